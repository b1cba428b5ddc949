"""Payments probably made twice: equal amounts to one vendor, spelled alike, within a month.

Names are compared once each, not once a payment. Two names that are at most two edits apart
become equal when at most two characters are deleted from each, so every short name is listed under
all its shortenings and only names that meet there are compared. Long names have too many of those. They
are cut into three parts instead, one of which two edits leave whole. Words that many vendors share,
such as a legal form, thus bring no pairs of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

EDITS = 2
# Longest name that is listed under its shortenings: about 500 of them.
SHORT = 32


def name_key(name: Column) -> Column:
    """The letters and digits of a name in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _without_one(text: Column) -> Column:
    """All texts that lack one character of ``text``, itself for an empty one."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def shortenings(name: Column) -> Column:
    """Hashes of the name with up to two characters deleted."""
    once = F.array_distinct(_without_one(name))
    twice = F.flatten(F.transform(once, _without_one))
    return F.array_distinct(F.transform(F.concat(F.array(name), once, twice), lambda text: F.xxhash64(text)))


def _part(name: Column, length: Column, number: Column, shift: Column) -> Column:
    """Hash of one of the parts that a name of ``length`` is cut into, as ``name`` has it ``shift`` characters on."""
    start, end = (F.floor(length * i / (EDITS + 1)).cast("int") for i in (number, number + 1))
    text = F.substring(name, F.greatest(start + shift, F.lit(0)) + 1, end - start)
    return F.xxhash64(length, number, text)


def _each(first: int, last: int, make) -> Column:
    return F.transform(F.sequence(F.lit(first), F.lit(last)), make)


def parts(name: Column) -> Column:
    """The name's parts, each hashed with its number and the name's length."""
    return _each(0, EDITS, lambda number: _part(name, F.length(name), number, F.lit(0)))


def places_of_parts(name: Column) -> Column:
    """What the parts of names up to two edits away would be, if they are whole in this one."""

    def at(longer: Column) -> Column:
        length = F.length(name) + longer
        return F.flatten(_each(0, EDITS, lambda number: _each(-EDITS, EDITS, lambda shift: _part(name, length, number, shift))))

    return F.array_distinct(F.flatten(_each(-EDITS, EDITS, at)))


def similar_names(names: DataFrame, name: str = "name") -> DataFrame:
    """Pairs of different names at most two edits apart, in both orders: ``name``, ``other`` and ``edits``.

    An edit inserts, deletes or replaces one character. Null and empty names are like none.
    """
    known = names.select(F.col(name).alias("name")).where("name != ''").distinct()
    # Names of a pair differ by two characters at most in length, so both are in at least one of the two lists.
    short = known.where(F.length("name") <= SHORT).select("name", F.explode(shortenings(F.col("name"))).alias("at"))
    long = known.where(F.length("name") >= SHORT - 1)
    found = long.select("name", F.explode(parts(F.col("name"))).alias("at"))
    sought = long.select("name", F.explode(places_of_parts(F.col("name"))).alias("at"))

    def meet(one: DataFrame, other: DataFrame) -> DataFrame:
        # Estimates don't see how much longer a list is than the names, and would send a long one to every machine.
        pairs = one.join(other.withColumnRenamed("name", "other").hint("merge"), "at").where("name < other")
        return pairs.select("name", "other")

    pairs = meet(short, short).unionByName(meet(found, sought)).unionByName(meet(sought, found)).distinct()
    close = pairs.withColumn("edits", F.levenshtein("name", "other", EDITS)).where("edits >= 0")
    both = F.explode(F.array(F.struct("name", "other"), F.struct(F.col("other").alias("name"), F.col("name").alias("other"))))
    return close.select(both.alias("pair"), "edits").select("pair.name", "pair.other", "edits")


def suspected_double_payments(spend: DataFrame, days: int = 30) -> DataFrame:
    """Pairs of expense ids paid the same positive amount at most ``days`` apart to vendors of like names.

    Names compare by ``name_key``. Rows without amount, date or such a name take no part, and copies of a row change
    nothing. Each payment looks for partners of its amount and vendor in its own stretch of days and the next, so
    a vendor paid often is spread over time. Returns ``first_id`` (the smaller), ``second_id``, ``amount``, and the
    smallest ``days_apart`` and ``edits`` among the pair's rows.
    """
    stretch = days + 1
    payments = materialize(
        spend.where((F.col("amount") > 0) & F.col("expense_date").isNotNull() & F.col("expense_id").isNotNull())
        .select("expense_id", "amount", F.unix_date("expense_date").alias("day"), name_key(F.col("vendor")).alias("name"))
        .where("name != ''")
        .distinct()
    )
    later = payments.select(
        F.col("expense_id").alias("later_id"), "amount", F.col("day").alias("later_day"), F.col("name").alias("other"),
        F.floor(F.col("day") / stretch).alias("stretch"),
    )
    stretches = F.explode(F.array(F.floor(F.col("day") / stretch), F.floor(F.col("day") / stretch) + 1)).alias("stretch")
    alike = payments.select("expense_id", "amount", "day", F.col("name").alias("other"), F.lit(0).alias("edits"), stretches)
    # Most amounts are paid to one name only at a time; those payments need not look under all the like names.
    names = later.groupBy("amount", "stretch").agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))
    looking = payments.select("*", stretches).join(names.hint("merge"), ["amount", "stretch"]).where("lowest != name or highest != name")
    like = materialize(similar_names(payments))
    near = looking.join(like.hint("merge"), "name").where("other between lowest and highest").select("expense_id", "amount", "day", "other", "edits", "stretch")
    apart = F.col("later_day") - F.col("day")
    # Of two payments, the earlier one finds the other; on one day, that with the smaller id.
    once = (apart > 0) & (F.col("later_id") != F.col("expense_id")) | (apart == 0) & (F.col("later_id") > F.col("expense_id"))
    pairs = alike.unionByName(near).join(later.hint("merge"), ["amount", "other", "stretch"]).where(once & (apart <= days))
    return pairs.groupBy(
        F.least("expense_id", "later_id").alias("first_id"), F.greatest("expense_id", "later_id").alias("second_id"), "amount"
    ).agg(F.min(apart).cast("int").alias("days_apart"), F.min("edits").cast("int").alias("edits"))
