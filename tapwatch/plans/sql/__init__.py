"""Reference queries for each job's output, written in plain DuckDB SQL over the tables of a data folder.

The statements favour clarity over scalability and share no logic with the jobs, so comparing
their results tests both. A ``$name`` placeholder expands to the statement of that name as
a subquery. Statements in ``steps`` read tables defined by the enclosing statement.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def load_statement(name: str, *search_dirs: Path) -> str:
    """Load a statement and expand its placeholders. Files in ``search_dirs`` may reference the built-in statements."""
    candidates = (
        folder / f"{name}.sql"
        for folder in (*search_dirs, _SQL_DIR, _SQL_DIR / "steps")
    )
    path = next((path for path in candidates if path.exists()), None)
    if path is None:
        raise FileNotFoundError(f"no statement is named {name}")
    template = Template(path.read_text())
    return template.substitute(
        {
            placeholder: f"(\n{load_statement(placeholder, *search_dirs)})"
            for placeholder in template.get_identifiers()
        }
    )
