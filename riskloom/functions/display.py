"""SQL expressions for investigator-facing text. The ``*_text`` formatters propagate nulls."""


def amount_text(amount: str) -> str:
    """Format an amount as currency, e.g. ``$1,234.50`` or ``$-12.00``."""
    return f"concat('$', format_number({amount}, 2))"


def score_text(probability: str) -> str:
    """Format a probability to four decimal places, e.g. ``0.1234``."""
    return f"format_number({probability}, '0.0000')"


def percent_text(probability: str) -> str:
    """Format a probability as a percentage, e.g. ``12.3%``."""
    return f"concat(format_number({probability} * 100, '0.0'), '%')"


def time_text(timestamp: str) -> str:
    """Format a timestamp as the UTC time of day, e.g. ``17:05:09``."""
    seconds = f"pmod(unix_seconds({timestamp}), 86400)"
    parts = (f"{seconds} div 3600", f"{seconds} div 60 % 60", f"{seconds} % 60")
    return " || ':' || ".join(f"lpad(string({part}), 2, '0')" for part in parts)


def alert_badge(probability: str) -> str:
    """Map a probability to an alert severity. An unscored rule hit maps to LOW."""
    return (
        f"CASE WHEN {probability} >= 0.7D THEN 'HIGH'"
        f" WHEN {probability} >= 0.3D THEN 'MED' ELSE 'LOW' END"
    )


def risk_band(risk_index: str) -> str:
    """Map a mean score to a risk label. Null maps to NO DATA to avoid a false alarm."""
    return (
        f"CASE WHEN {risk_index} IS NULL THEN 'NO DATA' WHEN {risk_index} < 0.3D THEN 'LOW RISK'"
        f" WHEN {risk_index} < 0.7D THEN 'MODERATE RISK' ELSE 'HIGH RISK' END"
    )
