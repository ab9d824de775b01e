"""Load the reference SQL that defines a job's expected output on a fresh store.

The queries are written for DuckDB, run against the input tables and are not tuned for scale. Each
is stored next to its job's module as ``sql/<job>.sql``. A ``-- uses: name`` directive includes
``sql/shared/<name>.sql``, from any domain, as a CTE with that name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (\w+)$", re.MULTILINE)


def _shared(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"**/sql/shared/{name}.sql")
    return f"{name} AS (\n{_read_query(path)})"


def _read_query(path: Path) -> str:
    query = path.read_text(encoding="utf-8")
    ctes = ",\n".join(map(_shared, _USES_DIRECTIVE.findall(query)))
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n" if ctes else query


def load_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _read_query(path) if path.exists() else None
