"""Judge page captures by the URL lists that were in force when they were fetched.

List changes are dated: an entry is added, and may be removed and added again.  They become
validity intervals, and each capture is compared with the intervals of its own host and of
the domains above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.llm.main_text import host
from rdfloom.llm.staging import small_side


def intervals(changes: DataFrame) -> DataFrame:
    """``(domain, category, since, until)`` from ``(domain, category, changed_at, listed)``.

    An entry holds from a change with ``listed`` true up to the next change, which it leaves out;
    the last has a null ``until``.  Of changes at one instant, listing wins.  Changes that lack a
    domain, category, time or direction are ignored.
    """
    usable = changes.dropna(subset=["domain", "category", "changed_at", "listed"])
    states = usable.groupBy(F.lower("domain").alias("domain"), "category", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("domain", "category").orderBy("changed_at")
    return (states.withColumn("until", F.lead("changed_at").over(order)).where("listed")
            .select("domain", "category", F.col("changed_at").alias("since"), "until"))


def domains(name: Column) -> Column:
    """A host and all domains above it: ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge(captures: DataFrame, changes: DataFrame, *, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and ``matches``, the sorted ``(domain, category)`` entries in force.

    Captures without a host or fetch time match nothing.  Columns of the added names are replaced.
    Each host is looked up once, so a host with very many captures costs no more than others:
    captures meet one row with all intervals of their host and pick those of their own time.
    """
    entry = F.struct("domain", "category", "since", "until")
    captures = captures.drop("blocked", "matches").withColumn("_host", host(F.col(url)))
    entries = small_side(staged(intervals(changes), "url-intervals"))
    listed = (captures.select("_host").where("_host is not null").distinct()
              .select(F.col("_host").alias("_listed"), F.explode(domains(F.col("_host"))).alias("domain"))
              .join(entries, "domain").groupBy("_listed").agg(F.collect_list(entry).alias("_entries")))
    listed = small_side(staged(listed, "listed-hosts"))
    time = F.col(fetched)
    active = F.filter("_entries", lambda e: (e["since"] <= time) & (e["until"].isNull() | (time < e["until"])))
    matches = F.array_sort(F.transform(active, lambda e: F.struct(e["domain"].alias("domain"), e["category"].alias("category"))))
    none = F.array().cast("array<struct<domain:string,category:string>>")
    return (captures.join(listed, F.col("_host") == F.col("_listed"), "left")
            .withColumn("matches", F.coalesce(matches, none)).withColumn("blocked", F.size("matches") > 0)
            .drop("_host", "_listed", "_entries"))
