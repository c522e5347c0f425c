"""SQL expressions for classification metrics and p-values."""

from riskloom.functions.sql import share, total

# Metrics over the columns from `confusion_matrix_aggs`; each is 0 when its denominator is 0.
CLASSIFICATION_METRICS = {
    "precision": share("tp", "tp + fp"),
    "recall": share("tp", "tp + fn"),
    "f1": share("2 * tp", "2 * tp + fp + fn"),
}
FALSE_POSITIVE_RATE = share("fp", "fp + tn")


def confusion_matrix_aggs(
    predicted: str,
    positives: str = "int(isFraud = 1)",
    negatives: str = "int(isFraud = 0)",
) -> dict[str, str]:
    """Return confusion matrix aggregates, excluding rows where ``predicted`` is null.

    ``positives`` and ``negatives`` give the fraud and non-fraud counts that each row represents.
    """
    return {
        "tp": total(positives, predicted),
        "fp": total(negatives, predicted),
        "fn": total(positives, f"NOT ({predicted})"),
        "tn": total(negatives, f"NOT ({predicted})"),
    }


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Compute the upper-tail chi-square p-value using Commons Math, which is bundled with Spark."""
    p_value = f"""double(java_method('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ',
        double({dof}) / 2, double({statistic}) / 2))"""
    return f"CASE WHEN {statistic} IS NULL THEN NULL WHEN {dof} < 1 THEN 1D ELSE {p_value} END"


def kolmogorov_p_value(statistic: str, n: str, m: str) -> str:
    """Compute the asymptotic two-sided p-value of a two-sample Kolmogorov-Smirnov statistic.

    For scaled statistics below 0.2, convergence is slow and the p-value is 1 to 12 decimal places.
    """
    scaled = f"({statistic} * sqrt(try_divide(double({n}) * {m}, {n} + {m})))"
    term = f"if(k % 2 = 1, 2, -2) * exp(-2 * pow(k * {scaled}, 2))"
    series = f"aggregate(sequence(1, 50), 0D, (tail, k) -> tail + {term})"
    return f"if({scaled} < 0.2D, 1D, {series})"
