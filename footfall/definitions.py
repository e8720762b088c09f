"""Reference SQL for each job's result, used as documentation and to validate the Spark code.

Each `<result>.sql` file in the package holds one DuckDB query over the input tables. The queries
favour clarity over scalability, so they join, duplicate and sort rows where the Spark jobs avoid
it. A `-- uses: a, b` line declares a query's dependencies on other results.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

# Alternative implementations that share another job's SQL definition.
_DEFINITION_ALIASES = {
    "report_from_mart": "traffic_report",
    "stream_traffic_report": "traffic_report",
    "stream_cart_to_purchase": "cart_outcomes",
    "stream_inactivity_visits": "inactivity_visits",
}


@cache
def defined_results() -> dict[str, Path]:
    """Map each result name to the path of its SQL definition."""
    sql_files = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
    return sql_files | {
        job: sql_files[result] for job, result in _DEFINITION_ALIASES.items()
    }


def build_definition_sql(name: str, **overrides: str) -> str:
    """Build a single query for the named result, with all its dependencies as CTEs.

    Each keyword argument overrides the query for the result of that name, such as `report_window`.
    """
    queries, deps, pending = {}, {}, [name]
    while pending:
        cte = pending.pop()
        queries[cte] = overrides.get(cte) or defined_results()[cte].read_text(
            encoding="utf-8"
        )
        deps[cte] = re.findall(
            r"\w+", "".join(re.findall(r"(?m)^-- uses:(.*)", queries[cte]))
        )
        pending += [dep for dep in deps[cte] if dep not in queries]
    cte_order = TopologicalSorter(deps).static_order()
    cte_sql = ",\n".join(f"{cte} AS (\n{queries[cte]})" for cte in cte_order)
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
