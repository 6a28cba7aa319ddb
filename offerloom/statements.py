"""Reference SQL statements for testing job outputs against another engine.

Each statement is a `<name>.sql` file next to the job's code, in DuckDB's dialect. An `{other}`
placeholder expands to the statement of that name as a subquery, so several jobs can share a step.
The statements favour readability over scalability.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load the named statement and expand its placeholders into a single query over the warehouse tables."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
