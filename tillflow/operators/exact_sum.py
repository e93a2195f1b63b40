"""Sums of decimal texts that are exact for any amount and rounded once.

An amount is taken apart into whole numbers of 18 digits, each with its place
(powers of 10^18).  Parts of one place add up without loss, in any order and
over several runs, so partial sums can be stored and merged later.  Common
amounts are one part at place 0, with their cents; only amounts with an exponent
or many digits have several.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "decimal(38,10)"
#: A plain amount of this many characters has at most 10 fraction digits.
_SHORT = 12


def amount_parts(text: str) -> Column:
    """Parts of the non-negative number in the text column ``text``, the one at place 0 first."""
    number = f"lower(trim({text}))"
    mantissa = f"substring_index({number}, 'e', 1)"
    exponent = f"coalesce(try_cast(substring_index({number}, 'e', -1) as int), 0)"
    fraction = f"if(instr({mantissa}, '.') > 0, substring_index({mantissa}, '.', -1), '')"
    scale = f"(if(instr({number}, 'e') > 0, {exponent}, 0) - length({fraction}))"
    # Zeros are added until the last digit stands at a multiple of 18 places.
    padded = f"concat(regexp_replace({mantissa}, '[^0-9]', ''), repeat('0', pmod({scale}, 18)))"
    several = f"""
        transform(array(named_struct('digits', {padded}, 'place', cast(floor({scale} / 18) as int))), x ->
          transform(sequence(0, cast((length(x.digits) - 1) / 18 as int)), k -> named_struct(
            'place', x.place + k,
            'part', cast(right(left(x.digits, length(x.digits) - 18 * k), 18) as {PART}))))[0]"""
    one = lambda value: f"array(named_struct('place', 0, 'part', coalesce(try_cast({value} as {PART}), 0)))"
    plain = f"length({text}) <= {_SHORT} and instr({number}, 'e') = 0"
    return F.expr(f"if({plain}, {one(text)}, concat({one('0')}, filter({several}, p -> p.part > 0)))")


def partial_sums(
    df: DataFrame, keys: Sequence[str | Column], text: str, others: Mapping[str, Column], largest: Sequence[str] = ()
) -> DataFrame:
    """Per key and ``place``, the sum ``part`` of the amounts in ``text``.

    ``others`` are numbers to add up beside it; each row's count once, at place 0.
    Of the columns ``largest`` the largest value is kept.
    """
    beside = [*(v.alias(n) for n, v in others.items()), *largest]
    rows = df.select(*keys, *beside, F.posexplode(amount_parts(text)).alias("_first", "_part"))
    names = rows.columns[: len(keys)]
    once = [F.sum(F.when(F.col("_first") == 0, F.col(n))).cast("bigint").alias(n) for n in others]
    return rows.groupBy(*names, F.col("_part.place").alias("place")).agg(
        *once, *(F.max(n).alias(n) for n in largest), F.sum("_part.part").alias("part")
    )


def merged_sums(partial: DataFrame, keys: Sequence[str], total: str, others: Sequence[str], kind: str = "double") -> DataFrame:
    """Totals per key of stored partial sums, rounded half up to cents."""
    return merged_totals(partial, keys, {total: F.col("part")}, others, kind)


def merged_totals(
    partial: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    others: Sequence[str],
    kind: str = "double",
    largest: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`merged_sums` for several totals, each with the parts it adds up."""
    highest = [F.max(n).alias(n) for n in largest]
    by_place = partial.groupBy(*keys, "place").agg(
        *(F.sum(n).alias(n) for n in others), *highest, *(F.sum(part).alias(f"_{n}") for n, part in totals.items())
    )
    sums = by_place.groupBy(*keys).agg(
        *(F.sum(n).cast("bigint").alias(n) for n in others),
        *highest,
        *(F.collect_list(F.struct("place", F.col(f"_{n}").alias("part"))).alias(f"_{n}") for n in totals),
    )
    return sums.select(*keys, *others, *largest, *(rounded_total(f"_{n}").try_cast(kind).alias(n) for n in totals))


def rounded_total(parts: str) -> Column:
    """The sum that some parts stand for, as decimal text with two fraction digits."""
    # From the last place on, 18 digits are written and the rest is carried;
    # half a cent is added, and what follows the cents is cut off.
    at = lambda place: f"aggregate(filter({parts}, x -> x.place = {place}), cast(0 as {PART}), (s, x) -> cast(s + x.part as {PART}))"
    whole = f"cast(floor({at('p')}) as decimal(38,0))"
    cents = f"cast(({at('0')} % 1BD) * 1000000000000000000BD + 5000000000000000 as decimal(38,0))"
    added = f"cast(acc.carry + {whole} + if(p = -1, {cents}, cast(0 as decimal(38,0))) as decimal(38,0))"
    lowest = f"least(-1, array_min(transform({parts}, x -> x.place)))"
    written = f"""
        aggregate(sequence({lowest}, array_max(transform({parts}, x -> x.place)) + 2),
          named_struct('carry', cast(0 as decimal(38,0)), 'digits', ''),
          (acc, p) -> named_struct(
            'carry', cast({added} div 1000000000000000000BD as decimal(38,0)),
            'digits', concat(lpad(cast({added} % 1000000000000000000BD as decimal(18,0)), 18, '0'), acc.digits)),
          acc -> concat(left(acc.digits, length(acc.digits) + 18 * {lowest}), '.',
            substring(acc.digits, length(acc.digits) + 18 * {lowest} + 1, 2)))"""
    only = f"size({parts}) = 1 and {parts}[0].place = 0"
    return F.expr(f"if({only}, cast(round({parts}[0].part, 2) as string), {written})")
