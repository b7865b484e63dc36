"""Identify each document's language by combining its text, declared code and host with Bayes' rule.

    P(language | evidence)  ∝  P(text | language) · P(declared code | language) · P(language | host)

The last two terms are estimated from the corpus by summing text-only likelihoods per host, domain, suffix
and declared code. Priors are smoothed hierarchically from host to domain to suffix to the whole corpus,
so a new host backs off to related hosts. A declared code is weighted by how well it agrees with the text
of other pages that declare it. Estimates are leave-one-out: no document counts as evidence for itself.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    map_from_arrays,
    size,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from hazeline.llm import arrays, web
from hazeline.llm.bit_filter import might_contain_row
from hazeline.llm.corpus import (
    join_on_row_key,
    cache_per_worker,
    configure_session,
    row_key,
    unique_column_name,
)
from hazeline.llm.language_model import UNKNOWN_LANGUAGE, LanguageModel
from hazeline.scratch import materialize, materialize_with_metrics

MIN_CONFIDENCE = 0.5
# Weight of a parent prior when smoothing the level below it, as a pseudo-count of documents.
PRIOR_STRENGTH = 10.0
# Assumed accuracy of declared codes and domain suffixes, before updating on the corpus.
DECLARATION_TRUST = 0.9
SUFFIX_TRUST = 0.6

_PRIOR_LEVELS = ("suffix", "domain", "host", "declared")


def _sum_elementwise(column: str, num_languages: int) -> Column:
    return expr(
        f"array({', '.join(f'zeroifnull(sum({column}[{index}]))' for index in range(num_languages))})"
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _apply_language_hint(
    prior: Column, languages: Sequence[str], hint: Column, weight: float
) -> Column:
    """Shift a fraction `weight` of the prior's mass to the `hint` language, if the model supports it."""
    one_hot = transform(lit(languages), lambda language: (language == hint).cast("int"))
    mixture = zip_with(
        prior, one_hot, lambda prob, is_hint: (1 - weight) * prob + weight * is_hint
    )
    return when(hint.isin(languages), mixture).otherwise(prior)


def _with_smoothed_prior(
    df: DataFrame, name: str, votes: Column, parent: Column
) -> DataFrame:
    """Add the group's leave-one-out language distribution, smoothed towards `parent`. Ungrouped rows get `parent`."""
    counts = zip_with(
        coalesce(votes, "likelihood"),
        "likelihood",
        lambda total, likelihood: total - likelihood,
    )
    weights = zip_with(
        counts,
        parent,
        lambda count, prob: greatest(count, lit(0.0)) + PRIOR_STRENGTH * prob,
    )
    weighted = df.withColumn(name, weights)
    return weighted.withColumn(
        name,
        zip_with(name, array_repeat(_array_sum(col(name)), size(name)), try_divide),
    )


def _compute_text_likelihoods(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with a `likelihood` array holding one value per language."""
    languages = model.languages
    get_model = cache_per_worker(
        docs.sparkSession,
        model.weights,
        lambda weights: LanguageModel(languages, weights),
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likelihoods = get_model().likelihoods(batch["text"]).ravel()
            list_array = arrays.to_list_array(
                likelihoods, np.arange(len(batch) + 1) * len(languages)
            )
            yield batch.drop_columns("text").append_column("likelihood", list_array)

    return docs.mapInArrow(
        score_batches, f"{docs.drop('text').schema.toDDL()}, likelihood array<double>"
    )


def _evidence_key(address: Column, declared: Column) -> Column:
    """Build a row key that includes all evidence, so rows share a prediction only if their evidence is identical."""
    return row_key(to_json(array(address, declared)))


def _predict_languages(
    docs: DataFrame,
    model: LanguageModel,
    address: Column,
    declared: Column,
    *extra_cols: str,
) -> DataFrame:
    """Return `row`, `language`, `confidence` and per-signal predictions for every row, passing `extra_cols` through."""
    configure_session(docs.sparkSession)
    languages = model.languages
    num_languages = len(model.languages)
    host = col("host")
    site = struct(
        web.extract_suffix(host).alias("suffix"),
        web.extract_domain(host).alias("domain"),
        "host",
        "declared",
    )
    metadata_cols = web.extract_host(address).alias("host"), declared.alias("declared")
    keyed = docs.select(
        _evidence_key(address, declared), "text", *metadata_cols, *extra_cols
    )
    inputs = keyed.select("row", site.alias("site"), "text", *extra_cols)
    evidence = materialize(
        _compute_text_likelihoods(inputs, model), "language-evidence"
    )
    by_site = evidence.groupBy("site").agg(
        _sum_elementwise("likelihood", num_languages).alias("votes")
    )
    site_totals = materialize_with_metrics(
        by_site, "sites", votes=_sum_elementwise("votes", num_languages)
    )
    sites = site_totals.rows.select("site", "site.*")
    for level in _PRIOR_LEVELS:
        groups = site_totals.rows.groupBy(col("site")[level].alias(level))
        sites = sites.join(
            groups.agg(
                _sum_elementwise("votes", num_languages).alias(f"{level}_votes")
            ),
            level,
            "left",
        )
    df = evidence.join(materialize(sites, "sites"), "site")

    df = _with_smoothed_prior(
        df,
        "corpus",
        lit(site_totals.figures["votes"]),
        lit([1 / num_languages] * num_languages),
    )
    suffix_map = map_from_arrays(
        lit(list(web.SUFFIX_LANGUAGES)), lit(list(web.SUFFIX_LANGUAGES.values()))
    )
    df = df.withColumn(
        "prior",
        _apply_language_hint(
            col("corpus"), languages, suffix_map[col("suffix")], SUFFIX_TRUST
        ),
    )
    for level in ("suffix", "domain", "host"):
        df = _with_smoothed_prior(df, "prior", col(f"{level}_votes"), col("prior"))
    declared_prior = _apply_language_hint(
        col("corpus"), languages, col("declared"), DECLARATION_TRUST
    )
    df = _with_smoothed_prior(df, "as_declared", col("declared_votes"), declared_prior)
    posterior = transform(
        arrays_zip("likelihood", "prior", "as_declared", "corpus"),
        lambda terms: terms["likelihood"]
        * terms["prior"]
        * terms["as_declared"]
        / terms["corpus"],
    )

    def argmax_language(weights: str) -> Column:
        return element_at(
            lit(languages), array_position(weights, array_max(weights)).cast("int")
        )

    return df.withColumn("posterior", posterior).select(
        "row",
        argmax_language("posterior").alias("language"),
        zeroifnull(
            try_divide(array_max("posterior"), _array_sum(col("posterior")))
        ).alias("confidence"),
        argmax_language("likelihood").alias("text_language"),
        argmax_language("prior").alias("host_language"),
        col("declared").alias("declared_language"),
        *extra_cols,
    )


def _string_or_null(column: Column | None) -> Column:
    return (lit(None) if column is None else column).cast("string")


def _is_accepted(min_confidence: float, wanted: Sequence[str] | None) -> Column:
    is_identified = (col("language") != UNKNOWN_LANGUAGE) & (
        col("confidence") >= min_confidence
    )
    return (
        is_identified
        if wanted is None
        else is_identified & col("language").isin(list(wanted))
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    address: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, predicted `language`, `confidence`, and whether it is `accepted`.

    `address` is a URL or source name, and `declared` is a language code from the markup. The columns
    `text_language`, `host_language` and `declared_language` hold the prediction from each signal alone.
    A document is accepted if its language is known, is in `wanted` (if given), and meets `min_confidence`.

    Null evidence is ignored. Texts that are null or have no letters get the unknown language "und" with
    zero confidence. Ties resolve to "und", then to the first language in alphabetical order.
    Duplicate rows are all returned and all contribute to the priors. Ids are passed through; other columns are ignored.
    """
    predictions = _predict_languages(
        docs, model, _string_or_null(address), _string_or_null(declared)
    )
    return predictions.select(
        "row.doc_id",
        *predictions.columns[1:],
        _is_accepted(min_confidence, wanted).alias("accepted"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    address: Column | None = None,
    declared: Column | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows accepted by `identify_languages`, keeping all columns and setting `lang` to the prediction."""
    address = _string_or_null(address)
    declared = _string_or_null(declared)
    labelled = docs.withColumn(
        "lang", _string_or_null(col("lang") if "lang" in docs.columns else None)
    )
    key = _evidence_key(address, declared)
    label_col = unique_column_name(docs, "language")
    label = when(_is_accepted(min_confidence, wanted), col("language")).otherwise(
        UNKNOWN_LANGUAGE
    )
    predictions = _predict_languages(labelled, model, address, declared, "lang").select(
        "row", "lang", label.alias(label_col)
    )
    # Only rejected or relabelled rows need to be joined to their prediction.
    is_rejected = col(label_col).eqNullSafe(UNKNOWN_LANGUAGE)
    changed_rows = materialize(predictions, "languages").filter(
        is_rejected | ~col(label_col).eqNullSafe(col("lang"))
    )
    changes = materialize_with_metrics(
        changed_rows.select("row", label_col).distinct(), "languages"
    )
    is_candidate = might_contain_row(changes, key)
    accepted = join_on_row_key(
        labelled.filter(is_candidate), changes.rows, key=key
    ).filter(~is_rejected)
    return labelled.filter(~is_candidate).union(
        accepted.withColumn("lang", coalesce(label_col, "lang")).drop(label_col)
    )
