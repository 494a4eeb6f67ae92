"""Extraction rules for each portal. To add a portal, define a `Layout` and pass it to the jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from gleanery.functions.text import (
    decimal_comma,
    drop_thousands_mark,
    nth_token,
    trim_area_unit,
    trim_currency,
    trim_room_label,
    trim_separators,
)
from gleanery.functions.urls import strip_query
from gleanery.operators.selectors import Field
from gleanery.operators.stages import Step


@dataclass(frozen=True)
class Layout:
    """Selectors and URL rules for one portal.

    ``fields`` are extracted from an ad page; without a ``canton`` field, an ad inherits the canton of its search.
    ``links`` selects the ad links on a result page. Pagination uses either ``page_count``, the last page number,
    or the ``next_page`` link. ``query_in_key`` sets whether the query string is part of an ad's key, and the
    regular expression ``ad_address`` distinguishes ad URLs from other URLs.
    """

    portal: str
    fields: Mapping[str, Field]
    links: str
    page_count: str | None = None
    next_page: str | None = None
    query_in_key: bool = False
    ad_address: str = "^[^?#]*/ad/[^/?#]"

    def ad_key(self, url: Column) -> Column:
        """Normalize an ad URL to the key under which the ad is stored."""
        return url if self.query_in_key else strip_query(url)

    def with_steps(self, **steps: Step) -> "Layout":
        """Return a copy with a cleaning step appended to each named field."""
        updated = {
            name: replace(
                self.fields[name], steps=(*self.fields[name].steps, steps[name])
            )
            for name in steps
        }
        return replace(self, fields={**self.fields, **updated})

    def with_paths(self, **paths: str) -> "Layout":
        """Return a copy with the XPath of each named field replaced."""
        updated = {
            name: replace(self.fields[name], path=path) for name, path in paths.items()
        }
        return replace(self, fields={**self.fields, **updated})


# The XPaths and node positions below are dictated by the two portals' markup.
_LOCATION_XPATH_A = '//article[h2="Standort"]//p/text()'
_HEADLINE_XPATH_A = "//article[1]/h2/text()"
_LOCATION_XPATH_B = "//address/span/text()"
_ENTRY_XPATH_B = '//div[h2="{}"]//dt[text()="{}:"]/following-sibling::*[1]'

LAYOUT_A = Layout(
    portal="a",
    fields={
        "address": Field(_LOCATION_XPATH_A, 1),
        "zip_code": Field(_LOCATION_XPATH_A, 2),
        "city": Field(_LOCATION_XPATH_A, 4),
        "canton": Field(_LOCATION_XPATH_A, 5, (trim_separators,)),
        "rooms": Field(_HEADLINE_XPATH_A, 1, (trim_room_label,)),
        "area_m2": Field(_HEADLINE_XPATH_A, 3, (trim_area_unit,)),
        "price_chf": Field("//article[1]/div/h2/text()", 1, (trim_currency,)),
        "date_available": Field(
            '//article[h2="Hauptangaben"]//tr[td="Verfügbarkeit"]//text()', 2
        ),
        "floor": Field('//article[h2="Hauptangaben"]//tr[td="Stockwerk"]//text()', 2),
        "utilities_chf": Field(
            '//article[h2="Preis"]//tr[starts-with(td,"Neben")]//text()',
            2,
            (trim_currency,),
        ),
    },
    links="//article//a/@href",
    page_count='//span[text()="Vorwärts"]/../../preceding-sibling::div[1]/*[last()]/text()',
)

LAYOUT_B = Layout(
    portal="b",
    fields={
        "address": Field(_LOCATION_XPATH_B, 1, (trim_separators,)),
        "zip_code": Field(_LOCATION_XPATH_B, 2, (partial(nth_token, position=1),)),
        "city": Field(_LOCATION_XPATH_B, 2, (partial(nth_token, position=2),)),
        "rooms": Field(
            _ENTRY_XPATH_B.format("Eckdaten", "Anzahl Zimmer") + "//text()",
            1,
            (trim_separators, decimal_comma),
        ),
        "area_m2": Field(
            _ENTRY_XPATH_B.format("Eckdaten", "Wohnfläche") + "/text()",
            1,
            (trim_area_unit,),
        ),
        "price_chf": Field(
            _ENTRY_XPATH_B.format("Kosten", "Miete") + "//text()",
            2,
            (trim_currency, drop_thousands_mark),
        ),
        "date_available": Field(
            _ENTRY_XPATH_B.format("Verfügbarkeit", "Verfügbar ab") + "//text()", 1
        ),
        "floor": Field(
            _ENTRY_XPATH_B.format("Eckdaten", "Etage") + "/text()",
            1,
            (trim_separators,),
        ),
        "utilities_chf": Field(
            _ENTRY_XPATH_B.format("Kosten", "Nebenkosten") + "//text()",
            2,
            (trim_currency,),
        ),
    },
    links='//div[@data-test="result-list"]//a/@href',
    next_page='//a[@aria-label="Zur nächsten Seite"]/@href',
    query_in_key=True,
)

LAYOUTS = (LAYOUT_A, LAYOUT_B)

# These layouts also accept one alternative label per portal and handle thousands separators in all amounts.
REVISED_LAYOUTS = (
    LAYOUT_A.with_steps(
        price_chf=drop_thousands_mark, utilities_chf=drop_thousands_mark
    ).with_paths(
        floor='//article[h2="Hauptangaben"]//tr[td="Stockwerk" or td="Etage"]//text()'
    ),
    LAYOUT_B.with_steps(utilities_chf=drop_thousands_mark).with_paths(
        price_chf='//div[h2="Kosten"]//dt[text()="Miete:" or text()="Mietzins:"]/following-sibling::*[1]//text()'
    ),
)


def filter_pages(pages: DataFrame, layouts: Sequence[Layout], *kinds: str) -> DataFrame:
    """Filter pages to the given kinds and to the portals covered by ``layouts``."""
    return pages.filter(
        pages["portal"].isin([layout.portal for layout in layouts])
        & pages["kind"].isin(*kinds)
    )


def dispatch_by_portal(
    layouts: Sequence[Layout], build_column: Callable[[Layout], Column]
) -> Column:
    """Select the expression for the layout matching each row's ``portal``, so one scan covers all portals."""
    portal = col("portal")
    return coalesce(
        *(when(portal == layout.portal, build_column(layout)) for layout in layouts)
    )
