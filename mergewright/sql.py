"""Reference SQL definitions of job results, in the DuckDB dialect.

Each job that can be expressed in SQL has a ``.sql`` file next to its code. These files document the
semantics, and the tests compare each job's output against its definition.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def load_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL definitions by name, inlining each ``${name}`` reference as a subquery."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE.sub(
            lambda include: f"(\n{expand_includes(include[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in sorted(templates)}
