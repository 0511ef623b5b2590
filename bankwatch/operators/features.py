"""The fraud feature view: enriched transactions with their card neighbours.

A card's sequence is its rows with equal non-null ``card_num`` ordered by
``trans_date`` then ``trans_id``. Each row gets the next row's time and city
and the amount, time and result of the rows 1, 2 and 3 places earlier; where
a neighbour is missing or its value is null, the row's own value stands in.
Rows without a card have no neighbours; each forms a sequence of its own, so
a flood of card-less lines never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankwatch.operators.enrich import ENRICHED_COLUMNS
from bankwatch.operators.sequence import sequence_neighbours

FEATURE_COLUMNS = ENRICHED_COLUMNS + [
    "next_trans_date", "next_city",
    "lag_amt_1", "lag_amt_2", "lag_amt_3",
    "lag_time_1", "lag_time_2", "lag_time_3",
    "lag_oper_res_1", "lag_oper_res_2", "lag_oper_res_3",
]

# Extra columns kept for rule variants and analytics: the previous row's city
# (to mark the later row of a city hop) and whether a next row exists.
EXTRA_COLUMNS = ["prev_city", "oper_type", "terminal_type"]

SEQUENCE_ORDER = ["trans_date", "trans_id"]


def card_day(col: str = "trans_date"):
    """Chunk of a card's sequence: the calendar day of the transaction."""
    return F.to_date(col)


def sequence_key() -> Column:
    """Key of a row's card sequence; a row without a card forms a sequence of its own.

    Card-less rows get their own ``trans_id`` as key, so they have no
    neighbours and, however many there are, spread over all tasks instead of
    meeting in the one task of a null key.
    """
    return F.struct(F.col("card_num").alias("card"),
                    F.when(F.col("card_num").isNull(), F.col("trans_id")).alias("alone"))


def fraud_feature_view(enriched: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Feature view over point-in-time enriched rows; one row per input row.

    Columns named in ``carry`` are kept, with the neighbours' values as
    ``next_<c>`` and ``prev_<c>_1`` to ``prev_<c>_3`` (null without a neighbour).
    Rows enriched with their ``part`` are windowed where they are; others are
    shuffled by card and day.
    """
    laid_out = "part" in enriched.columns
    seq = sequence_neighbours(
        enriched if laid_out else enriched.withColumn("card_key", sequence_key()), key="card_key", order=SEQUENCE_ORDER,
        chunk=card_day(), prev_cols=["amt", "trans_date", "oper_result", "terminal_city", *carry],
        n_prev=3, next_cols=["trans_date", "terminal_city", *carry], part="part" if laid_out else None,
    )

    def nb(name: str, fallback: str) -> Column:
        return F.coalesce(F.col(name), F.col(fallback))

    cols = [F.col(c) for c in ENRICHED_COLUMNS]
    cols.append(nb("next_trans_date", "trans_date").alias("next_trans_date"))
    cols.append(nb("next_terminal_city", "terminal_city").alias("next_city"))
    for kind, source in (("amt", "amt"), ("time", "trans_date"), ("oper_res", "oper_result")):
        for k in (1, 2, 3):
            cols.append(nb(f"prev_{source}_{k}", source).alias(f"lag_{kind}_{k}"))
    cols.append(nb("prev_terminal_city_1", "terminal_city").alias("prev_city"))
    cols.append(nb("prev_trans_date_1", "trans_date").alias("prev_trans_date"))
    cols.extend([F.col("oper_type"), F.col("terminal_type")])
    for c in carry:
        cols.extend([F.col(c), F.col(f"next_{c}"), *[F.col(f"prev_{c}_{k}") for k in (1, 2, 3)]])
    return seq.select(*cols)
