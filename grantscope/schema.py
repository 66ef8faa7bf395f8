"""Declared schemas and constraints of the research staffing and funding model.

Eight entity tables describe projects, funders, researchers, scholarships
(stipends), contracts, publications, reports and funding. Five more tables
carry what arrives after an export: contract changes and four kinds of
requests. Every reader in the library uses these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

ENTITY_TABLES = (
    "project",
    "funder",
    "researcher",
    "scholarship",
    "contract",
    "publication",
    "report",
    "funding",
)

ARRIVING_TABLES = (
    "contract_change",
    "promotion_request",
    "closure_request",
    "closure_batch",
    "access_request",
)

STORED_RESULTS = ("annual_funding", "stipend_equity")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    # File sources read every column as nullable; required columns are
    # enforced by the integrity checks, not by the reader.
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, S, D, I, TS = T.LongType(), T.StringType(), T.DateType(), T.IntegerType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "project": _struct(("project_id", L), ("title", S), ("start_date", D), ("end_date", D)),
    "funder": _struct(
        ("funder_id", L), ("tax_id", S), ("name", S), ("funder_type", S), ("contact", S)
    ),
    "researcher": _struct(
        ("researcher_id", L),
        ("tax_id", S),
        ("degree", S),
        ("email", S),
        ("phone", S),
        ("first_name", S),
        ("last_name", S),
    ),
    "scholarship": _struct(
        ("scholarship_id", L),
        ("project_id", L),
        ("amount", MONEY),
        ("category", S),
        ("process_no", S),
    ),
    "contract": _struct(
        ("contract_id", L),
        ("researcher_id", L),
        ("project_id", L),
        ("scholarship_id", L),
        ("signed_on", D),
        ("expires_on", D),
        ("link_type", S),
    ),
    "publication": _struct(
        ("publication_id", L), ("project_id", L), ("doi", S), ("title", S), ("published_on", D)
    ),
    "report": _struct(("project_id", L), ("seq", I), ("submitted_on", D), ("body", S)),
    "funding": _struct(("funder_id", L), ("project_id", L), ("amount", MONEY)),
    "contract_change": _struct(
        ("change_id", L),
        ("op", S),
        ("contract_id", L),
        ("researcher_id", L),
        ("project_id", L),
        ("scholarship_id", L),
        ("signed_on", D),
        ("expires_on", D),
        ("link_type", S),
        ("changed_at", TS),
        ("arrived_at", TS),
    ),
    "promotion_request": _struct(
        ("request_id", L),
        ("researcher_id", L),
        ("project_id", L),
        ("amount", MONEY),
        ("category", S),
        ("process_no", S),
        ("new_degree", S),
        ("requested_at", TS),
    ),
    "closure_request": _struct(
        ("request_id", L), ("project_id", L), ("reason", S), ("requested_at", TS)
    ),
    "closure_batch": _struct(
        ("request_id", L), ("project_id", L), ("reason", S), ("requested_at", TS)
    ),
    "access_request": _struct(
        ("request_id", L), ("role", S), ("table_name", S), ("action", S), ("requested_at", TS)
    ),
}

# Primary keys of the entity tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "project": ("project_id",),
    "funder": ("funder_id",),
    "researcher": ("researcher_id",),
    "scholarship": ("scholarship_id",),
    "contract": ("contract_id",),
    "publication": ("publication_id",),
    "report": ("project_id", "seq"),
    "funding": ("funder_id", "project_id"),
}

# Columns that may hold nulls; every other entity column is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    "funder": ("contact",),
    "researcher": ("phone",),
    "scholarship": ("process_no",),
    "contract": ("scholarship_id",),
}

# Unique columns besides the primary keys (nulls never collide).
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("funder", "tax_id"),
    ("researcher", "tax_id"),
    ("researcher", "email"),
    ("scholarship", "process_no"),
    ("contract", "scholarship_id"),
    ("publication", "doi"),
)

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("scholarship", "project_id", "project", "project_id"),
    ("contract", "project_id", "project", "project_id"),
    ("contract", "researcher_id", "researcher", "researcher_id"),
    ("contract", "scholarship_id", "scholarship", "scholarship_id"),
    ("publication", "project_id", "project", "project_id"),
    ("report", "project_id", "project", "project_id"),
    ("funding", "project_id", "project", "project_id"),
    ("funding", "funder_id", "funder", "funder_id"),
)

# Declared text limits in characters: the VARCHAR / CHAR widths of the model.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "project": {"title": 255},
    "funder": {"tax_id": 14, "name": 150, "funder_type": 50, "contact": 100},
    "researcher": {
        "tax_id": 11,
        "degree": 50,
        "email": 150,
        "phone": 20,
        "first_name": 50,
        "last_name": 50,
    },
    "scholarship": {"category": 50, "process_no": 100},
    "contract": {"link_type": 50},
    "publication": {"doi": 255, "title": 255},
}

# Money columns declared DECIMAL(10,2): at most 8 integer digits and 2 decimals.
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "scholarship": ("amount",),
    "funding": ("amount",),
}


def required_columns(table: str) -> list[str]:
    """Columns of an entity table that must never be null."""
    optional = set(NULLABLE.get(table, ()))
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]
