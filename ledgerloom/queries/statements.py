"""Plain DuckDB statements of what the queries return from raw extracts, to check them against.

They are written in the most direct way, with none of the queries' care for scale.
"""

import re
from importlib.resources import files

from ledgerloom.entities import CORE_ENTITIES, file_stem


def get_equivalent_statements() -> dict[str, str]:
    """A self-contained statement by query name, over views named like the extracts: raw_loans, etl_log..."""
    scripts = (files("ledgerloom.queries") / "sql").iterdir()
    return {
        script.name.removesuffix(".sql"): _with_helper_views(
            script.read_text(encoding="utf-8")
        )
        for script in sorted(scripts, key=lambda script: script.name)
    }


def _with_helper_views(statement: str) -> str:
    used = [
        f"{name} AS ({body})"
        for name, body in _build_helper_views().items()
        if re.search(rf"\b{name}\b", statement)
    ]
    return (
        f"WITH {', '.join(used)}\nSELECT * FROM (\n{statement})" if used else statement
    )


def _build_helper_views() -> dict[str, str]:
    """The entities, their staging tables, and every table's rows stacked in raw_rows and staged_rows."""
    views = {
        "entities": f"SELECT unnest({[entity.name for entity in CORE_ENTITIES]}) AS entity"
    }
    raw_rows, staged_rows = [], []
    for entity in CORE_ENTITIES:
        extract = f"raw_{file_stem(entity.name)}"
        labelled_key = f"'{entity.name}' AS entity, {entity.key[0]} AS id"
        views[entity.staging_table] = (
            f"SELECT DISTINCT {', '.join(entity.columns)} FROM {extract}"
        )
        raw_rows.append(
            f"SELECT {labelled_key}, _imported_at, _source_file, _file_date FROM {extract}"
        )
        staged_rows.append(
            f"SELECT {labelled_key}, min(_imported_at) AS first_seen, max(_imported_at) AS last_seen "
            f"FROM {extract} GROUP BY {', '.join(entity.columns)}"
        )
    return {
        **views,
        "raw_rows": " UNION ALL ".join(raw_rows),
        "staged_rows": " UNION ALL ".join(staged_rows),
    }
