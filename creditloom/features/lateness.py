"""Days-past-due (DPD) thresholds and flags for the lender's own payment histories."""

from __future__ import annotations

from creditloom.functions.flags import threshold_flag

SEVERE_DPD_DAYS = 120


def build_dpd_flags(prefix: str, dpd_column: str = "sk_dpd") -> dict[str, str]:
    """Build flag expressions for past due, past due by under 120 days, and past due by 120 days or more."""
    return {
        f"{prefix}is_dpd": threshold_flag(dpd_column, above=0),
        f"{prefix}is_dpd_under_120": threshold_flag(
            dpd_column, above=0, below=SEVERE_DPD_DAYS
        ),
        f"{prefix}is_dpd_over_120": threshold_flag(
            dpd_column, at_least=SEVERE_DPD_DAYS
        ),
    }
