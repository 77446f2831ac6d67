"""Array expressions that avoid the repeated evaluation incurred by Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    call_function,
    element_at,
    expr,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from docferry.functions.columns import ColumnOrName, column

_BLOCK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def let_sql(name: str, value: str, body: str) -> str:
    """Return the SQL equivalent of `let`, binding `value` to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def build_sql_column(value: ColumnOrName, build_sql: Callable[[str], str]) -> Column:
    """Build a column from the SQL that `build_sql` returns for a variable bound to `value`."""
    lambda_expr = expr(f"given -> {build_sql('given')}")
    return call_function("transform", array(column(value)), lambda_expr)[0]


def cumulative_aggregate(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Like `aggregate`, but return the accumulator after each item. Bind `items` with `let` first.

    Appending to an array copies it, so intermediate states are collected in small blocks.
    """

    def scan(values: Column, seed: Column, merge_fn: Callable) -> Column:
        def append_state(states: Column, value: Column) -> Column:
            return array_append(states, merge_fn(element_at(states, -1), value))

        return aggregate(values, array_compact(array(seed)), append_state)

    def scan_blocks(blocks: Column) -> Column:
        block_seeds = scan(
            blocks, initial, lambda state, block: aggregate(block, state, merge)
        )
        states = zip_with(
            blocks, block_seeds, lambda block, state: scan(block, state, merge)
        )
        return transform(
            array_compact(states), lambda block: F.slice(block, 2, _BLOCK_SIZE)
        )

    block_starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_BLOCK_SIZE))
    return flatten(
        let(
            transform(block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE)),
            scan_blocks,
        )
    )
