"""Column expressions used by the queries: time, text and flags."""
from reelcount.functions.time import (days_between, elapsed_hours, elapsed_seconds,
                                      epoch_seconds, hours_between, month_string, plus_days)

__all__ = [
            "days_between", "elapsed_hours",
           "elapsed_seconds", "epoch_seconds", "hours_between", "month_string", "plus_days"]
