"""Reading the text columns of the extract as typed values.

Money and order times arrive as text and are often dirty (blanks, ``abc``,
three decimals, impossible days, bare dates). These expressions turn them into
typed values without ever failing a job, whatever the session's ANSI setting:
text that does not read becomes NULL. They stay JVM-side built-ins, so they
run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.schemas import MONEY

# Plain decimal text: optional sign, digits, optional fraction.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# yyyy-MM-dd, optionally followed by HH:mm:ss (hours 00-23) and a fraction of a second.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str, money: T.DecimalType = MONEY) -> Column:
    """Text -> decimal(10,2): blanks trimmed, rounded half-up to two places.

    NULL for NULL, empty or non-numeric text and for values that do not fit
    the type (10^8 or more in magnitude for decimal(10,2)).
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(money))


def parse_time(c: Column | str) -> Column:
    """Text -> timestamp without zone.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with an optional fraction, or ``yyyy-MM-dd``
    meaning midnight, after trimming blanks. Impossible dates (2025-02-30) and
    any other text give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(TIME_TEXT), t.try_cast(T.TimestampNTZType()))


def money_unreadable(c: Column | str) -> Column:
    """True when non-null text does not read as money (a ``bad_value``)."""
    c = _col(c)
    return c.isNotNull() & parse_money(c).isNull()


def time_unreadable(c: Column | str) -> Column:
    """True when non-null text does not read as an order time."""
    c = _col(c)
    return c.isNotNull() & parse_time(c).isNull()
