"""Small least-squares models expressed as aggregates, so groups of any size can be fitted from partial sums."""

from __future__ import annotations

from collections.abc import Sequence

from reelyard.functions.sql import sql_call


def ridge_fit(
    features: Sequence[str], target: str, l2_penalty: float, output_col: str
) -> dict[str, str]:
    """Build named aggregate expressions for ridge regression. The last, ``output_col``, is the coefficient array.

    The intermediate expressions solve the normal equations by Gaussian elimination using lateral column aliases,
    and can be dropped afterwards. The L2 penalty keeps the diagonal positive, so no pivoting is needed.
    """
    num_features = len(features)
    terms = [*features, target]
    agg_exprs = {}
    for row in range(num_features):
        for column in range(row, num_features + 1):
            product_sum = f"sum({terms[row]} * {terms[column]})" + (
                f" + {l2_penalty}" if row == column else ""
            )
            elimination_terms = (
                f" - _u{pivot}_{row} * _u{pivot}_{column} / _u{pivot}_{pivot}"
                for pivot in range(row)
            )
            agg_exprs[f"_u{row}_{column}"] = product_sum + "".join(elimination_terms)
    for row in reversed(range(num_features)):
        substitution_terms = "".join(
            f" - _u{row}_{column} * _w{column}"
            for column in range(row + 1, num_features)
        )
        agg_exprs[f"_w{row}"] = (
            f"(_u{row}_{num_features}{substitution_terms}) / _u{row}_{row}"
        )
    return {
        **agg_exprs,
        output_col: sql_call("array", (f"_w{row}" for row in range(num_features))),
    }
