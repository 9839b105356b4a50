"""Finding a runner's earlier results, also where a name was misspelt.

Two names with at most ``ERRORS`` errors share a group of letters: if one is
cut into ``ERRORS`` + 1 groups, each error spoils one of them at most. So names
of the same town, country, gender and about the same birth year are only
compared if they have such a group in common, at about the same place. Results
are first reduced to one row for each name, with the years it ran in, so a
frequent name isn't paired with itself.

Every runner is sent to the place of each such group, so these rows are kept
few and short: only the longer of two names looks for the other, places are
numbers, and the results of the longer name are fetched once a match is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.text import casefold, unicode_strip
from paceline.session import materialize

ERRORS = 2
GROUPS = ERRORS + 1
#: Birth years that meet at one place.
SPAN = 5


def _cut(length: Column, group: int) -> tuple[Column, Column]:
    """Where the letter group begins (from 0) in a name of ``length``, and how long it is; later groups are the longer ones."""
    rest = length % GROUPS
    base = ((length - rest) / GROUPS).cast("int")
    longer = rest - (GROUPS - group)  # groups before this one that have a letter more
    return base * group + F.greatest(longer, F.lit(0)), base + (longer >= 0).cast("int")


def stored_groups(name: Column) -> Column:
    """The letter groups of a name, each with the name's length and its number."""
    length = F.length(name)
    cuts = [(_cut(length, k), k) for k in range(GROUPS)]
    return F.array(*[F.struct(length.alias("length"), F.lit(k).alias("number"), F.substring(name, begin + 1, size).alias("letters")) for (begin, size), k in cuts])


def searched_groups(name: Column) -> Column:
    """The letter groups that a similar name, no longer than ``name``, can have in common with it.

    For each length that the other name may have, a group is looked for only
    as far from its place as the errors before and after it can move it.
    """
    length, found = F.length(name), []
    for longer in range(ERRORS + 1):
        other = length - longer
        for k in range(GROUPS):
            begin, size = _cut(other, k)
            for shift in range(max(-k, longer - (ERRORS - k)), min(k, longer + ERRORS - k) + 1):
                inside = (other > 0) & (begin + shift >= 0) & (begin + shift + size <= length)
                group = F.struct(other.alias("length"), F.lit(k).alias("number"), F.substring(name, begin + shift + 1, size).alias("letters"))
                found.append(F.when(inside, group))
    return F.array_compact(F.array(*found))


def _places(groups: Column, *births: Column) -> Column:
    """A number for each letter group in a town and a span of birth years, for the spans that hold ``births``."""
    spans = F.array_distinct(F.array(*[F.floor(b / SPAN) for b in births]))
    return F.array_distinct(F.flatten(F.transform(spans, lambda s: F.transform(groups, lambda g: F.xxhash64("gender", "country", "city", s, g)))))


def _best_before(year: Column, held: Column, errors: Column) -> Column:
    """Of ``held`` results (``year``, ``bib``), the latest before ``year``, as a struct whose smallest is the best match."""
    earlier = F.filter(held, lambda h: h["year"] < year)
    return F.array_min(F.transform(earlier, lambda h: F.struct((-h["year"]).alias("ago"), errors.alias("errors"), h["bib"].alias("bib"))))


def _same_names(results: DataFrame) -> DataFrame:
    """The best earlier result under the same name, for each name, birth year and ``year``."""
    name = ["gender", "country", "name"]
    # One result for each birth year and year is enough, so a frequent name's list stays short.
    years = results.dropna(subset=[*name, "born"]).groupBy(*name, "born", "year").agg(F.min("bib").alias("bib"))
    names = years.groupBy(*name).agg(F.collect_list(F.struct("born", "year", "bib")).alias("held"))

    def match(own: Column) -> Column:
        near = F.filter("held", lambda h: F.abs(h["born"] - own["born"]) <= 1)
        return F.struct(own["born"].alias("born"), own["year"].alias("year"), _best_before(own["year"], near, F.lit(0)).alias("exact"))

    return names.select(*name, F.inline(F.transform("held", match))).where("exact is not null")


def _misspelt_names(results: DataFrame) -> DataFrame:
    """The best earlier result under a similar name of the same town, for each runner and ``year``."""
    town = ["gender", "country", "city"]
    runner = [*town, "born", "name"]
    known = results.dropna(subset=runner)
    years = known.groupBy(*runner, "year").agg(F.min("bib").alias("bib"))
    runners = years.groupBy(*runner).agg(F.collect_list(F.struct("year", "bib")).alias("held"))

    born, name = F.col("born"), F.col("name")
    longer = known.select(*runner).distinct().select(
        name.alias("long_name"), born.alias("long_born"), F.explode(_places(searched_groups(name), born)).alias("place")
    )
    shorter = runners.select(*runner, "held", F.explode(_places(stored_groups(name), born - 1, born + 1)).alias("place"))
    errors = F.levenshtein("long_name", "name", ERRORS)
    similar = longer.join(shorter, "place").where((F.abs(F.col("long_born") - born) <= 1) & (F.col("long_name") != name) & (errors >= 0))
    similar = similar.select(*runner, "held", "long_name", "long_born", errors.alias("errors"))
    # Towns are compared here, as two places could have the same number.
    others = runners.select(*town, born.alias("long_born"), name.alias("long_name"), F.col("held").alias("long_held"))
    pairs = similar.join(others, [*town, "long_born", "long_name"])

    def side(born: str, name: str, held: str, other: str) -> Column:
        return F.struct(F.col(born).alias("born"), F.col(name).alias("name"), F.col(held).alias("held"), F.col(other).alias("other"))

    sides = F.array(side("born", "name", "held", "long_held"), side("long_born", "long_name", "long_held", "held"))
    per_year = pairs.select(*town, "errors", F.inline(sides)).select(*runner, "errors", "other", F.explode("held.year").alias("year"))
    return per_year.groupBy(*runner, "year").agg(F.min(_best_before(F.col("year"), F.col("other"), F.col("errors"))).alias("misspelt"))


def runner_previous_result(r: DataFrame) -> DataFrame:
    """Each result's most recent earlier result of the same runner.

    Returns a row per distinct ``year`` and ``bib``, with ``previous_year``,
    ``previous_bib`` and ``errors``, all NULL if there is none. Results match
    if gender and country are equal, birth years differ by at most one, and
    the names are equal, or have one or two errors (characters added, left out
    or replaced) and the home town is equal. The latest year wins, then the
    fewest errors, then the smallest bib. Names and towns are compared without
    case and outer blanks. A missing value matches nothing.
    """
    name = F.concat(casefold(unicode_strip("fname")), F.lit(" "), casefold(unicode_strip("lname")))
    results = r.select("year", "bib", "gender", "country", (F.col("year") - F.col("age")).alias("born"), name.alias("name"), casefold(unicode_strip("city")).alias("city"))
    results = materialize(results.distinct())
    found = results.join(_same_names(results), ["gender", "country", "name", "born", "year"], "left")
    found = found.join(_misspelt_names(results), ["gender", "country", "city", "born", "name", "year"], "left")
    match = F.least("exact", "misspelt")
    return found.select("year", "bib", (-match["ago"]).cast("int").alias("previous_year"), match["bib"].alias("previous_bib"), match["errors"].cast("int").alias("errors"))
