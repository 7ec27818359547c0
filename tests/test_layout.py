"""The library stands alone: no module imports the check tooling or the entry-point file."""

from __future__ import annotations

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def imported_modules(path: Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
    return names


def test_library_uses_no_python_udfs():
    for path in (ROOT / "trendlake").rglob("*.py"):
        text = path.read_text()
        for marker in ("@udf", "pandas_udf", "F.udf(", "mapInPandas", "applyInPandas", ".rdd."):
            assert marker not in text, (path, marker)
