"""Scan a corpus for licences row by row, without a shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get

from tillwatch.llm.common.kernels import sanitise_text, with_kernel_columns
from tillwatch.llm.licences.matching import TemplateIndex
from tillwatch.llm.licences.templates import (
    ALL_RIGHTS_RESERVED,
    LicenceTemplate,
    get_builtin_templates,
)
from tillwatch.llm.licences.wording import to_lowercase_utf8, normalise_words

# The templates are serialised with every task. This limit is about three times the size of the full SPDX licence list.
MAX_TEMPLATE_CHARACTERS = 16_000_000

_MATCHES_SCHEMA = pa.schema(
    {"licences": pa.list_(pa.struct({"licence": pa.string(), "dice": pa.float64()}))}
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    min_percent: int = 80,
) -> DataFrame:
    """Annotate each row with the licences whose text or notice appears anywhere in its ``text``.

    ``licences`` lists each detected licence with the Dice coefficient of its best passage, which is at least
    ``min_percent`` percent. The list is ordered by descending evidence, with ties broken by name. ``licence`` and
    ``dice`` hold the first entry, except that a licence grant takes precedence over the "All rights reserved" notice
    that often precedes it.

    If nothing matches, as for a null or empty text, the list is empty and the other two columns are null. Existing
    columns with these three names are overwritten. Matching is lexical, so a licence that is only quoted also matches.
    """
    templates = get_builtin_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARACTERS} characters."
        )
    index = TemplateIndex(templates, min_percent)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                index.matches(normalise_words(text))
                for text in to_lowercase_utf8(batch["text"])
            )
            yield pa.record_batch(
                [
                    [
                        [(match.licence, match.dice) for match in matches]
                        for matches in results
                    ]
                ],
                _MATCHES_SCHEMA,
            )

    grants = F.filter("licences", lambda match: match["licence"] != ALL_RIGHTS_RESERVED)
    primary_match = coalesce(get(grants, 0), get("licences", 0))
    scanned = with_kernel_columns(docs, scan_batches, _MATCHES_SCHEMA, sanitise_text())
    return scanned.withColumns(
        {"licence": primary_match["licence"], "dice": primary_match["dice"]}
    )
