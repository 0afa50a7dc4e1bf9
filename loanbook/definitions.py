"""Reference SQL definitions of the job results, which the tests run on DuckDB.

Each package stores them in its ``sql`` folder, one file per result, written for clarity rather than
speed. A file reads the source tables and the dependencies declared in its ``-- uses:`` comment.
There, ``later_<name>`` refers to that definition after the next delivery has been merged, and
``after_<step>_<name>`` refers to it after only the merges up to that step, with the same report date.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_MERGES = [
    (f"stage_{entity}", f"merge_{entity}")
    for entity in ("customers", "loans", "installments", "payments")
]
# For each prefix, a mapping from CTE name to the definition that overrides it.
_CTE_OVERRIDES = {
    "later_": dict(_MERGES, report_day="next_report_day"),
    **{
        f"after_{merge}_": dict(_MERGES[:step_count])
        for step_count, (_, merge) in enumerate(_MERGES, 1)
    },
    "after_recovery_": dict(_MERGES, stage_payments="recovered_payments"),
}


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by definition name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_definition_sql(name: str) -> str:
    """Return a self-contained query for a definition, with its dependencies included as CTEs."""
    return _build_query(name, stand_ins={})


def _build_query(name: str, stand_ins: Mapping[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in stand_ins:
            ctes[cte_name] = get_definition_sql(stand_ins[cte_name])
        elif prefix := next(filter(cte_name.startswith, _CTE_OVERRIDES), None):
            ctes[cte_name] = _build_query(
                cte_name.removeprefix(prefix), _CTE_OVERRIDES[prefix]
            )
        elif cte_name not in ctes:
            sql = definition_files()[cte_name].read_text(encoding="utf-8").strip()
            for dependency in re.findall(
                r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
            ):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
