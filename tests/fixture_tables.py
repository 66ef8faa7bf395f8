"""A small hand-made dataset whose answers are worked out by hand.

Names, titles and ids are made up for the tests. Required columns the cases
do not need are filled with unique values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from grantscope.schema import SCHEMAS
from grantscope.sources.tables import Tables

D = dt.date.fromisoformat
M = Decimal

AS_OF = D("2024-06-01")


def edge_rows():
    return {
        "project": [
            (1, "Alpha", D("2022-01-10"), D("2025-01-10")),
            (2, "Beta", D("2022-05-01"), D("2024-12-31")),
            (3, "Gamma", D("2023-03-01"), D("2025-03-01")),
            (4, "Empty", D("2023-07-01"), D("2024-07-01")),
        ],
        "funder": [
            (1, "00000000000001", "F1", "Público", None),
            (2, "00000000000002", "F2", "Privado", None),
            (3, "00000000000003", "F3", "PÚBLICO", None),
            (4, "00000000000004", "F4", "Misto", None),
        ],
        "researcher": [
            (1, "00000000001", "Mestre", "r1@example.org", None, "Ana", "Silva"),
            (2, "00000000002", "Doutor", "r2@example.org", None, "Ana", "Silva"),
            (3, "00000000003", "Mestre", "r3@example.org", None, "Rui", "Lima"),
            (4, "00000000004", "Graduando", "r4@example.org", None, "Eva", "Reis"),
        ],
        "scholarship": [
            (1, 1, M("3100.00"), "Doutorado", "P1"),
            (2, 1, M("3100.00"), "Doutorado", "P2"),
            (3, 1, M("700.00"), "IC", None),
            (4, 2, M("2100.00"), "Mestrado", None),
        ],
        "contract": [
            (1, 1, 1, 1, D("2022-01-10"), D("2022-12-31"), "Bolsista"),
            (2, 1, 2, 4, D("2022-12-31"), D("2023-06-30"), "Bolsista"),
            (3, 1, 1, None, D("2023-07-30"), D("2024-06-01"), "Voluntário"),
            (4, 2, 1, 2, D("2023-01-01"), D("2025-01-01"), "Bolsista"),
            (5, 3, 3, None, D("2023-03-01"), D("2023-03-31"), "Voluntário"),
            (6, 3, 3, None, D("2023-05-01"), D("2024-12-31"), "Voluntário"),
        ],
        "funding": [
            (1, 1, M("10000.00")),
            (2, 1, M("300.00")),
            (1, 2, M("1000.00")),
            (3, 2, M("2500.00")),
            (4, 3, M("500.00")),
        ],
        "publication": [
            (1, 1, "10.1/a", "Paper A", D("2022-12-31")),
            (2, 1, "10.1/b", "Paper B", D("2023-07-30")),
            (3, 1, "10.1/c", "Paper C", D("2021-01-01")),
            (4, 2, "10.1/d", "Paper D", D("2023-01-15")),
        ],
        "report": [
            (1, 1, D("2023-01-01"), "Progress report"),
            (1, 2, D("2023-06-01"), "short"),
            (3, 1, D("2023-06-01"), "0123456789"),
        ],
    }


def edge_tables(spark, **changes) -> Tables:
    """The edge dataset as a `Tables` bundle; `changes` replaces row lists."""
    rows = edge_rows()
    rows.update(changes)
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return Tables(spark, None, frames)
