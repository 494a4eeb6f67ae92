"""Load the ``.sql`` files next to the jobs. Each is a DuckDB reference query written for clarity, not scale."""

import re
from pathlib import Path


def load_query(name: str) -> str:
    """Load ``<name>.sql``, inlining each ``{{other}}`` as a subquery. Queries use views named after input tables."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_query(match[1])})",
        path.read_text(encoding="utf-8"),
    )
