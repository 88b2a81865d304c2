"""Reference SQL (DuckDB dialect) stating what queries return, for tests.

Each ``.sql`` file in ``sql/`` is named for what it computes. A file whose
first line is ``-- needs: <prelude>`` builds on the CTEs of that prelude
files (``network_model``, ``evidence_facts``, ``cohort``, ``expression``,
``regulon_json_entries``, comma-separated); its body may add CTEs of its own by starting with
``, name AS (...)``. Inputs are views named after the
input tables.
"""

from __future__ import annotations

from importlib import resources

PRELUDES = ("network_model", "evidence_facts", "cohort", "expression", "regulon_json_entries")


def _read(name: str) -> str:
    return resources.files("regflow.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = []
    for entry in resources.files("regflow.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql"):
            stem = entry.name[: -len(".sql")]
            if stem not in PRELUDES:
                names.append(stem)
    return sorted(names)


def _cte_list(prelude: str) -> str:
    """A prelude's CTE definitions without its comments and leading ``WITH``."""
    body = "\n".join(line for line in prelude.splitlines() if not line.lstrip().startswith("--"))
    body = body.strip()
    return body[len("WITH"):].strip() if body.upper().startswith("WITH") else body


def sql_for(query: str) -> str:
    """Full SQL text for ``query``, with its preludes in front."""
    body = _read(query)
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if not first.startswith("-- needs:"):
        return body
    preludes = [name.strip() for name in first.split(":", 1)[1].split(",") if name.strip()]
    ctes = ",\n".join(_cte_list(_read(name)) for name in preludes)
    return "WITH " + ctes + "\n" + body
