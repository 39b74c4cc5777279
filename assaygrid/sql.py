"""Reference queries in DuckDB SQL, used to validate the Spark results independently.

Each query's SQL lives in ``<query>.sql`` next to its code. A ``${name}`` placeholder expands to
the shared fragment in ``_<name>.sql``.
"""

import re
from pathlib import Path


def load_statements() -> dict[str, str]:
    """Return a mapping from query name to its fully expanded SQL statement."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    templates = {file.stem: file.read_text(encoding="utf-8").strip() for file in files}

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: expand(f"_{match[1]}"), templates[name]
        )

    return {name: expand(name) for name in templates if not name.startswith("_")}
