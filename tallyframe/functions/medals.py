"""Medal flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three award values, exactly as the feed spells them.
AWARDS = ("Gold", "Silver", "Bronze")

# Text that stands for "no medal" once a null medal has been filled.
MISSING_MEDAL = "None"

# Two ways to decide whether a row won a medal:
#   "listed":       the medal is one of AWARDS, exactly;
#   "not_sentinel": the medal is anything other than MISSING_MEDAL, so text
#                   such as NA or a misspelt award also counts.
AWARD_RULES = ("listed", "not_sentinel")


def medal_or_missing(col: Column | str) -> Column:
    """Null medal becomes the text None; other values are kept as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(MISSING_MEDAL))


def award_flags(medal: Column | str, rule: str = "listed") -> dict[str, Column]:
    """0/1 int columns gold, silver, bronze and is_medalist for a filled medal."""
    if rule not in AWARD_RULES:
        raise ValueError(f"unknown award rule {rule!r}; expected one of {AWARD_RULES}")
    m = F.col(medal) if isinstance(medal, str) else medal
    flags = {
        name.lower(): F.when(m == name, F.lit(1)).otherwise(F.lit(0))
        for name in AWARDS
    }
    if rule == "listed":
        is_medalist = flags["gold"] + flags["silver"] + flags["bronze"]
    else:
        is_medalist = F.when(m != MISSING_MEDAL, F.lit(1)).otherwise(F.lit(0))
    return {"is_medalist": is_medalist, **flags}
