"""Extract named fields from a DataFrame of HTML pages without a shuffle. Malformed pages never fail the job."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from gleanery.functions.markup import get_conversion_error, well_formed
from gleanery.functions.text import blank_to_null, first_non_empty, get_nth_node
from gleanery.functions.xpath import extract_nodes, extract_nodes_by_position
from gleanery.operators.stages import Step, apply_steps
from gleanery.operators.tables import prevent_filter_pushdown


@dataclass(frozen=True)
class Field:
    """A field defined by an XPath, a 1-based node position and the steps that clean the node's text.

    ``fallbacks`` are additional (path, position) pairs used when the primary selector yields no value, for example
    while a portal serves both its old and new layouts.
    """

    path: str
    position: int = 1
    steps: tuple[Step, ...] = ()
    fallbacks: tuple[tuple[str, int], ...] = ()

    @property
    def nodes(self) -> tuple[tuple[str, int], ...]:
        return (self.path, self.position), *self.fallbacks

    def clean(self, *texts: Column) -> Column:
        """Clean each node's text and return the first non-empty result, or null if there is none."""
        cleaned = [apply_steps(text, *self.steps) for text in texts]
        return (
            blank_to_null(cleaned[0])
            if len(cleaned) == 1
            else first_non_empty(array(*cleaned))
        )


def with_document(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``document``, its well-formed equivalent."""
    return pages.withColumn("document", well_formed(pages["html"])).drop("html")


def extract_field_texts(document: Column, fields: Mapping[str, Field]) -> Column:
    """Extract the raw text of every field's nodes into a single array."""
    return extract_nodes_by_position(
        document, [node for field in fields.values() for node in field.nodes]
    )


def clean_field_texts(texts: Column, fields: Mapping[str, Field]) -> dict[str, Column]:
    """Return each field's cleaned value from the array produced by `extract_field_texts`."""
    positions = count(1)
    return {
        name: field.clean(*(get_nth_node(texts, next(positions)) for _ in field.nodes))
        for name, field in fields.items()
    }


def select_nodes(
    pages: DataFrame, selectors: Mapping[str, str], error_col: str | None = None
) -> DataFrame:
    """Replace ``html`` with one array of nodes per named XPath. Each path must end in ``text()`` or an attribute.

    A page that fails conversion yields no nodes. The error is stored in ``error_col``, if given.
    """
    documents = with_document(pages)
    error = get_conversion_error(documents["document"])
    safe_document = when(error.isNull(), documents["document"]).otherwise("<html/>")
    nodes = {
        name: extract_nodes(safe_document, path) for name, path in selectors.items()
    }
    return documents.withColumns(
        nodes | ({error_col: error} if error_col else {})
    ).drop("document")


def with_fields(
    documents: DataFrame, fields: Mapping[str, Field], condition: str = "true"
) -> DataFrame:
    """Add one cleaned text column per field to the output of `with_document`; null unless ``condition`` is true."""
    texts = prevent_filter_pushdown(
        when(expr(condition), extract_field_texts(documents["document"], fields))
    )
    return (
        documents.withColumn("_texts", texts)
        .withColumns(clean_field_texts(col("_texts"), fields))
        .drop("_texts")
    )


def extract_fields(pages: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Replace ``html`` with one cleaned text column per named field."""
    return with_fields(with_document(pages), fields).drop("document")
