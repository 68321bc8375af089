"""Matching staged jobs to pricing rows by alternative rules.

A job may be offered pricing rows by four rules that have no priority among them; the lowest
offered ``spm_id`` wins. A literal translation (one join on ``rule1 OR rule2 OR ...``) has no
equality common to its branches and plans as a nested-loop join over jobs x pricing rows.
Because only the least id survives and the minimum over a union is the least of the minimums,
each rule is reduced to a lookup that is unique on its own equi-join key and holds the least id
it offers; the jobs are then left-joined to each lookup (no row is multiplied) and ``least``
of the ids is taken. The lookups derive from the pricing sheet, a dimension whose size is
checked before it is broadcast.

Several pricing sheets can be matched at once: ``within`` names columns that the jobs and the sheets'
rows share, such as a sheet's time, and a job is then only offered rows that agree with it on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofdesk.functions.scalar import null_default
from proofdesk.session import small_side

RULES = ("wave", "sole", "scoped", "client")
WAVE_SENTINEL = -1


def wave_key(col_name: str) -> F.Column:
    """The wave used for matching: a NULL wave reads as -1, so it matches NULL and a real -1."""
    return null_default(F.col(col_name), WAVE_SENTINEL)


def exact_wave_candidates(jobs: DataFrame, config: DataFrame) -> DataFrame:
    """Every (staged row, pricing row) pair with equal client, survey and wave (NULL wave = -1)."""
    c = small_side(config.select(F.col("client_id").alias("_c"), F.col("survey_id").alias("_s"),
                                 wave_key("wave_id").alias("_w"), "spm_id"))
    j = jobs.select("job_id", "client_id", "survey_id", "wave_id")
    return (j.join(c, (F.col("client_id") == F.col("_c")) & (F.col("survey_id") == F.col("_s"))
                   & (wave_key("wave_id") == F.col("_w")))
             .select("job_id", "client_id", "survey_id", "wave_id", "spm_id"))


def sole_config_groups(config: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """(client, survey) pairs holding exactly one pricing row, with that row's id and wave.

    Rows are counted, not distinct waves.
    """
    return (config.groupBy(*within, "client_id", "survey_id")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("spm_id").alias("spm_id"),
                       F.first("wave_id").alias("wave_id"))
                  .where(F.col("_n") == 1)
                  .select(*within, "client_id", "survey_id", "spm_id", "wave_id"))


def override_offers(config: DataFrame, overrides: DataFrame, within: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The two override lookups: scoped by (client, survey, wave), and whole-client by client.

    A scoped rule offers its pricing row only if that row has the rule's client and survey; a
    whole-client rule (NULL survey and wave) offers it if the row exists at all.
    """
    cfg = config.select(*within, "spm_id", F.col("client_id").alias("_cc"), F.col("survey_id").alias("_cs"))
    o = overrides.select("client_id", "survey_id", "wave_id", "spm_id")
    scoped = (o.where(F.col("survey_id").isNotNull() & F.col("wave_id").isNotNull())
               .join(cfg, (o.spm_id == cfg.spm_id) & (o.client_id == cfg._cc)
                     & (o.survey_id == cfg._cs))
               .select(*within, o.client_id, o.survey_id, o.wave_id, o.spm_id))
    whole = o.where(F.col("survey_id").isNull() & F.col("wave_id").isNull())
    if within:
        whole = whole.join(cfg.select(*within, "spm_id").distinct(), "spm_id")
    else:
        whole = whole.join(cfg, "spm_id", "left_semi")
    whole = whole.select(*within, "client_id", "spm_id")
    return scoped, whole


def override_candidates(jobs: DataFrame, config: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every (staged row, override offer) pair, with the offering rule ('scoped' or 'client')."""
    scoped, whole = override_offers(config, overrides)
    j = jobs.select("job_id", "client_id", "survey_id", "wave_id")
    s = small_side(scoped.select(F.col("client_id").alias("_c"), F.col("survey_id").alias("_s"),
                                 F.col("wave_id").alias("_w"), "spm_id"))
    w = small_side(whole.select(F.col("client_id").alias("_c"), "spm_id"))
    by_scope = (j.join(s, (F.col("client_id") == F.col("_c")) & (F.col("survey_id") == F.col("_s"))
                       & (F.col("wave_id") == F.col("_w")))
                 .select("job_id", "client_id", "survey_id", "wave_id", "spm_id",
                         F.lit("scoped").alias("rule")))
    by_client = (j.join(w, F.col("client_id") == F.col("_c"))
                  .select("job_id", "client_id", "survey_id", "wave_id", "spm_id",
                          F.lit("client").alias("rule")))
    return by_scope.unionByName(by_client)


def rule_lookups(config: DataFrame, overrides: DataFrame, within: Sequence[str] = ()) -> dict[str, tuple[list[str], DataFrame]]:
    """Per rule: the job columns it joins on, and a lookup unique on them holding the least id."""
    wave = (config.groupBy(*within, "client_id", "survey_id", wave_key("wave_id").alias("_wave"))
                  .agg(F.min("spm_id").alias("wave")))
    sole = sole_config_groups(config, within).select(*within, "client_id", "survey_id", F.col("spm_id").alias("sole"))
    scoped, whole = override_offers(config, overrides, within)
    scoped = scoped.groupBy(*within, "client_id", "survey_id", "wave_id").agg(F.min("spm_id").alias("scoped"))
    whole = whole.groupBy(*within, "client_id").agg(F.min("spm_id").alias("client"))
    return {
        "wave": ([*within, "client_id", "survey_id", "_wave"], wave),
        "sole": ([*within, "client_id", "survey_id"], sole),
        "scoped": ([*within, "client_id", "survey_id", "wave_id"], scoped),
        "client": ([*within, "client_id"], whole),
    }


def match_rules(jobs: DataFrame, config: DataFrame, overrides: DataFrame,
                keep_rules: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """Each staged row (repeats kept) with ``spm_id``, the least id any rule offers, and ``rule``,
    the first of wave, sole, scoped, client that offers it. Unmatched rows keep NULL in both.

    Output: the job's columns plus ``spm_id`` and ``rule``; with ``keep_rules`` also one column
    per rule holding the least id that rule offers.
    """
    out = jobs.withColumn("_wave", wave_key("wave_id"))
    for rule, (keys, lookup) in rule_lookups(config, overrides, within).items():
        lk = small_side(lookup.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], rule))
        cond = None
        for i, k in enumerate(keys):
            c = F.col(k) == F.col(f"_k{i}")
            cond = c if cond is None else cond & c
        out = out.join(lk, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])
    best = F.least(*[F.col(r) for r in RULES])
    rule = F.lit(None).cast("string")
    for r in reversed(RULES):
        rule = F.when(F.col(r) == F.col("spm_id"), F.lit(r)).otherwise(rule)
    out = out.withColumn("spm_id", best).withColumn("rule", rule).drop("_wave")
    return out if keep_rules else out.drop(*RULES)
