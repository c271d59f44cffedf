"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file reads the landed tables, registered as views under their
own names, and returns what the job of the same name returns. The test suite
compares the Spark jobs with these statements. A statement that starts from another
job's result names it in braces, ``({project_lot_releases})``.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of job ``name``, with the statements it names filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda named: load(named[1]), text)
