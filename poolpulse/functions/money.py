"""SQL expressions for exact decimal sums of monetary amounts."""

from __future__ import annotations


def cast_to_total(amount: str) -> str:
    """Cast an amount to the decimal type used for all totals, treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(28, 2))"


def total(amount: str) -> str:
    """Aggregate non-null amounts into an exact sum, or 0 if there are none."""
    return cast_to_total(f"sum({amount})")


def sum_amounts(*amounts: str) -> str:
    """Compute the exact row-wise sum of non-null amounts, or 0 if there are none."""
    return cast_to_total(" + ".join(f"coalesce({amount}, 0)" for amount in amounts))


def spend_statistics(total_spent: str, n_amounts: str) -> dict[str, str]:
    """Build total, mean and transaction count expressions from a total and its non-null count.

    The transaction count is defined as total divided by mean, so it is null when the total is 0.
    """
    return {
        "tot_spent": total_spent,
        "mean_spent": f"try_divide(CAST({total_spent} AS DOUBLE), {n_amounts})",
        "num_trans": f"IF({total_spent} != 0, CAST({n_amounts} AS BIGINT), NULL)",
    }
