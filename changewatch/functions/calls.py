"""Operation types and validation rules for replication gateway calls.

The expressions read the columns of ``change_events``.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

UPDATE = "update"
DELETE_ROW = "delete"
DELETE_FAMILY = "deleteColumnFamily"
DELETE_COLUMN = "deleteColumn"
COMPARE = "compare"
FLUSH = "flush"
CLOSE = "close"

DELETE_OPS = [DELETE_ROW, DELETE_FAMILY, DELETE_COLUMN]
MUTATION_OPS = [UPDATE, *DELETE_OPS]
LIFECYCLE_OPS = [FLUSH, CLOSE]
OPS = [*MUTATION_OPS, COMPARE, *LIFECYCLE_OPS]

# A column of the replicated table is identified by a three-part key; a cell is one version of a column.
COLUMN_KEY = ["row_key", "family", "qualifier"]
TEXT_FIELDS = [*COLUMN_KEY, "value"]
CELL_FIELDS = [*TEXT_FIELDS, "ts_ms"]

# The top-level fields used by each op.
FIELDS_BY_OP = {
    DELETE_ROW: ["row_key"],
    DELETE_FAMILY: ["row_key", "family"],
    DELETE_COLUMN: ["row_key", "family", "qualifier"],
    COMPARE: ["row_key"],
}


def op_in(*ops: str) -> Column:
    return F.col("op").isin(*ops)


def op_has_field(field: str) -> Column:
    """Return whether the call's op uses the top-level ``field``."""
    return op_in(*(op for op, fields in FIELDS_BY_OP.items() if field in fields))


def op_field(field: str) -> Column:
    """Return the top-level ``field``, or null if the call's op does not use it."""
    return F.when(op_has_field(field), F.col(field))


def is_keyed_mutation() -> Column:
    """Return whether the call is a mutation with a non-null row key."""
    return op_in(*MUTATION_OPS) & F.col("row_key").isNotNull()


def has_required_fields() -> Column:
    """Return whether all top-level fields used by the call's op are non-null."""
    return reduce(
        and_, (~op_has_field(field) | F.col(field).isNotNull() for field in COLUMN_KEY)
    )


def is_complete(cell: Column) -> Column:
    """Return whether ``cell`` and all of its fields are non-null."""
    return reduce(and_, (cell[field].isNotNull() for field in CELL_FIELDS))


def rejection_reason() -> Column:
    """Return the reason the sink cannot serialize the call, or null if it can."""
    has_incomplete_cell = F.exists("cells", lambda cell: ~is_complete(cell))
    return F.when(~op_in(*OPS), "unknown_op").when(
        op_in(UPDATE) & has_incomplete_cell, "incomplete_cell"
    )
