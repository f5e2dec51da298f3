"""Split trips into training and test sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, to_date

# Hold out whole days so that duplicate trips cannot leak between the training and test sets.
HELD_OUT_DAYS = (7, 14, 21, 28)


def split_by_day(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets. Trips with a null pickup time are excluded from both."""
    is_held_out = dayofmonth(to_date("pickup_datetime")).isin(*HELD_OUT_DAYS)
    return trips.filter(~is_held_out), trips.filter(is_held_out)
