"""Synthetic rows and HTML pages for tests. All addresses, ads and clients are fictional; many are deliberately invalid."""

import random
from datetime import date, datetime, timedelta

from gleanery.plans.campaign.files import DATA_TYPES

CSV_HEADER = ",".join(DATA_TYPES)


def make_date(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def make_noon_timestamp(day_number: int) -> datetime:
    return datetime(2023, 12, 31, 12) + timedelta(days=day_number)


def make_ad_url(ad_id, portal="a") -> str:
    return f"https://{portal}.example/ad/{ad_id}"


def ad_html_a(price="CHF 1850.—", zip_code="9000") -> str:
    return (
        f"<main><article><h2>3,5 Zimmer<!-- -->, <!-- -->85 m²</h2><div><h2>{price}</h2></div></article>"
        f"<article><h2>Standort</h2><p>Musterweg 7<br>{zip_code}<!-- --> <!-- -->St. Gallen<!-- -->, SG</article>"
        "<article><h2>Hauptangaben</h2><table><tr><td>Verf&uuml;gbarkeit<td>01.04.2024"
        "<tr><td>Stockwerk<td>2. Stock</table></article>"
        "<article><h2>Preis</h2><table><tr><td>Nebenkosten (Monat)</td><td>CHF 200.—</td></tr></table></article></main>"
    )


def ad_html_b(price="1’850.–", zip_code="9000") -> str:
    return (
        f"<address><span>Musterweg 7, </span><span>{zip_code} St. Gallen</span></address>"
        "<div><h2>Kosten</h2><dl><dt>Nebenkosten:<dd><span>CHF </span><span>200.–</span>"
        f"<dt>Miete:<dd><span>CHF </span><span>{price}</span></dl></div>"
        "<div><H2>Eckdaten</H2><dl><dt>Anzahl Zimmer:</dt><dd>3.5</dd><dt>Etage:</dt><dd>2</dd>"
        "<dt>Wohnfläche:</dt><dd>85 m<sup>2</sup></dd></dl></div>"
        "<div><h2>Verfügbarkeit</h2><dl><dt>Verfügbar ab:</dt><dd>sofort</dd></dl></div>"
    )


def make_results_html_a(*hrefs, last_page=None) -> str:
    pager = f"<section><div><a>1</a><a>{last_page}</a></div><div><a><span>Vorwärts</span></a></div></section>"
    links = "".join(
        f'<article><a href="{href}">Ad</a><a>Merken</a></article>' for href in hrefs
    )
    return f'<nav><a href="/help">Hilfe</a></nav><main>{links}{pager if last_page else ""}</main>'


def make_results_html_b(*hrefs, next_page=None) -> str:
    links = "".join(f'<div><a href="{href}">Ad</a></div>' for href in hrefs)
    next_link = (
        f'<a aria-label="Zur n&auml;chsten Seite" href="{next_page}">weiter</a>'
        if next_page
        else ""
    )
    return f"<div data-test=result-list>{links}</div>{next_link}"


def make_page(seq, kind, url, html, on=30, **overrides) -> dict:
    portal = "b" if "//b." in url else "a"
    row = {
        "seq": seq,
        "run_id": 1,
        "request_url": url,
        "url": url,
        "portal": portal,
        "kind": kind,
        "canton": "ZH",
    }
    return {**row, "fetched_at": make_noon_timestamp(on), "html": html, **overrides}


def make_listing(seq, url, scraped=1, seen=1, **overrides) -> dict:
    row = {
        "seq": seq,
        "url": url,
        "address": "Musterweg 7",
        "zip": "9000",
        "city": "St. Gallen",
        "canton": "SG",
    }
    return {
        **row,
        "price_chf": 1800,
        "rooms": "3,5",
        "date_scraped": make_date(scraped),
        "date_last_seen": make_date(seen),
        **overrides,
    }


def make_item(seq, url, on=30, **overrides) -> dict:
    return make_listing(
        seq, url, on, on, **{"zip_code": "9000", "price_chf": "1800", **overrides}
    )


def make_record(delivery_id, line_no, **overrides) -> dict:
    values = (
        7,
        40,
        "admin.",
        "single",
        "basic.4y",
        "no",
        "yes",
        "may",
        13,
        200,
        2,
        0,
        "failure",
        93.9,
        4.8,
        "no",
    )
    return {
        "delivery_id": delivery_id,
        "line_no": line_no,
        **dict(zip(DATA_TYPES, values)),
        **overrides,
    }


def make_csv_line(**overrides) -> str:
    return ",".join(
        str(value)
        for name, value in make_record(0, 0, **overrides).items()
        if name in DATA_TYPES
    )


def make_delivery(delivery_id, *lines) -> list[tuple]:
    return [(delivery_id, line_no, line) for line_no, line in enumerate(lines, 1)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate all input tables from low-cardinality values so ties, duplicates, nulls and edge cases are common."""
    rng = random.Random(seed)
    unique_ids = iter(rng.sample(range(-5_000, 5_000), 10_000))

    def pick(*values):
        return rng.choice(values)

    def make_random_url(portal=None) -> str:
        return make_ad_url(
            pick(0, *rng.choices(range(70), k=4)),
            portal or pick("a", "a", "b", "b", "c"),
        ) + pick("", "", "?s=1")

    def shuffle_with_duplicates(rows: list) -> list:
        return rng.sample(rows + rows[:8] + rows[:1] * 5, len(rows) + 13)

    def make_random_listing() -> dict:
        scraped_day = rng.randrange(-70, 32, 3)
        return make_listing(
            next(unique_ids),
            make_random_url(),
            scraped_day,
            pick(
                scraped_day - 4, scraped_day, scraped_day + 6, scraped_day + 45, 23, 24
            ),
            address=pick(
                "Seestrasse 1",
                "SEESTR. 1",
                "Seestr.12",
                "Sestr 21",
                "Ährenweg 3",
                "ahrenweg 3a",
                "🏠",
                ". ",
            ),
            zip=pick("9000", "9000", "9000", "１２３４"),
            city=pick("St. Gallen", "St.", "St. Fiden", "Bern"),
            canton=pick("SG", "SG", "SG", "ZH", "zh"),
            price_chf=pick(*range(1800, 2100, 50), 1800, 1800, 0, -5, 900_000),
            rooms=pick("3,5", "3,5", "3,5", "3.5", "Studio"),
            area_m2=pick(None, 0, 70, 70, *range(60, 84, 2)),
            floor=pick(None, "EG", "2. Stock", "2", "1000", "2\n"),
            utilities_chf=pick(None, 200, 200),
            date_available=pick(None, make_date(60), make_date(60)),
        )

    def make_random_item() -> dict:
        return make_item(
            next(unique_ids),
            make_random_url(),
            rng.randrange(28, 40),
            price_chf=pick(
                "1800",
                "1800",
                "1800",
                "+7",
                "-0",
                "\xa01800\n",
                "1’850",
                "1'850.-",
                "",
                None,
                "9" * 19,
            ),
            zip_code=pick(*["9000"] * 7, "１２３４", "9000\n", "CH-80", None),
            rooms=pick("3,5", "3,5", "3,5", " ", "", None),
            city=pick("Zürich", 'Bad "Ragaz"\\', " Bern\t", "Chur", ""),
            area_m2=pick("85", "85.5", "1e3", None),
            utilities_chf=pick("200", "1’200", "200.-", None),
            date_available=pick(
                "1.4.2024",
                "29.02.1500",
                "1.1.0001",
                "01.01.0000",
                "1.4.24",
                "31.02.2024",
                None,
            ),
        )

    def make_random_page() -> dict:
        portal = pick("a", "b")
        kind = pick("start", "results", "ad", "ad", "price", "price", "price")
        url = make_random_url(portal)
        price = pick("CHF 1800.—", "1850.–", "CHF 1900.—", "1’800.–", "auf Anfrage")
        html = (ad_html_a if portal == "a" else ad_html_b)(
            price, pick("9000", "9000", "9000", "900")
        )
        if kind in ("start", "results"):
            url = f"https://{portal}.example/list/zh?ep={rng.randrange(8)}"
            hrefs = [
                make_random_url(),
                make_random_url(portal),
                pick("../ad/1", "//a.example/ad/2?b&a#c", "mailto:x@a.example", "3"),
            ]
            html = make_results_html_a(*hrefs, last_page=pick("1", " 4 ", "18+", "-3"))
            html = (
                html
                if portal == "a"
                else make_results_html_b(*hrefs, next_page=f"?ep={rng.randrange(9)}")
            )
        return make_page(
            next(unique_ids),
            kind,
            url,
            pick(*[html] * 9, "", None),
            pick(29, 30, 31, 37),
            run_id=pick(1, 2),
            request_url=pick(url, url, url, make_random_url(portal)),
            canton=pick("ZH", "ZH", "BE", None),
            page_template=pick("https://a.example/list/zh?ep={page}", None),
        )

    def make_random_request(page: dict) -> dict:
        edge_case_urls = (
            "https://u:p@A.Example:80/x?b=1&&a#f",
            "https://a.example/x?&a&b=1",
            "https://nota.example",
            "https://",
            "x",
        )
        return {
            **page,
            "request_id": next(unique_ids),
            "request_url": pick(*[page["request_url"]] * 12, *edge_case_urls),
            "portal": pick(*[page["portal"]] * 6, "c"),
            "canton": pick("ZH", "BE", None),
            "issued_at": page["fetched_at"]
            - timedelta(seconds=pick(-1, 0, 1, 1800, 3600, 3601)),
        }

    def make_random_record(delivery_id: int, line_no: int) -> dict:
        invalid_overrides = [
            *(
                {flag: value}
                for flag in ("mortgage", "campaign_outcome", "previous_outcome")
                for value in ("Yes", None)
            ),
            *(
                {"month": month, "day": day}
                for month, day in (("feb", 29), ("May", 1), ("13", 1), ("may", 2**40))
            ),
            {"education": "unknown.x", "credit_default": "no "},
        ]
        base_values = {
            "client_id": pick(None, *range(12)),
            "job": pick("admin.", " sr.mgmt. ", "unknown", 'cook, "head"', None),
            "education": pick("basic.4y", "unknown", None),
            "month": pick("jan", "feb", "05", "dec", None),
            "number_contacts": pick(None, 0, 1, 2, 9),
            "previous_outcome": pick("success", "nonexistent"),
            "cons_price_idx": pick(93.5, 94.25, float("inf"), None),
            "campaign_outcome": pick("yes", "no"),
        }
        return make_record(
            delivery_id,
            line_no,
            **{
                **base_values,
                **(pick({}, *invalid_overrides) if delivery_id > 4 else {}),
            },
        )

    def to_quoted_csv_line(row: dict, columns: list[str]) -> str:
        return ",".join(
            (
                "NA"
                if row.get(name) is None
                else '"' + str(row[name]).replace('"', '""') + '"'
            )
            for name in columns
        )

    pages = [make_random_page() for _ in range(320)]
    records = [
        make_random_record(delivery_id, line_no)
        for delivery_id in range(7)
        for line_no in range(2, 22)
    ]
    lines = [
        *make_delivery(
            10,
            "\N{BYTE ORDER MARK}" + CSV_HEADER + ",age",
            make_csv_line(age="40+") + ",9",
            "",
            make_csv_line(age=" 4"),
        ),
        *make_delivery(11, CSV_HEADER, make_csv_line(), make_csv_line(job='"open')),
        *make_delivery(
            12, CSV_HEADER, make_csv_line(cons_price_idx=".5"), make_csv_line() + ","
        ),
        *make_delivery(
            13,
            CSV_HEADER.replace("mortgage", "Mortgage"),
            make_csv_line(client_id="9" * 20),
        ),
        *make_delivery(14, CSV_HEADER),
        *make_delivery(15, "", make_csv_line()),
        *make_delivery(
            16,
            CSV_HEADER,
            "1,2",
            CSV_HEADER,
            make_csv_line(cons_price_idx="1e3", job='5" nail'),
        ),
        (17, 2, make_csv_line()),
    ]
    for delivery_id in range(7):
        columns = rng.sample([*DATA_TYPES, "branch"], len(DATA_TYPES) + 1)
        delivery_lines = (
            to_quoted_csv_line(row, columns)
            for row in records
            if row["delivery_id"] == delivery_id
        )
        lines += make_delivery(delivery_id, ",".join(columns), *delivery_lines)
    raw_price_values = (
        "CHF 1800.—",
        "CHF 1800.—",
        "1850",
        "CHF\xa0-5.–",
        "1’800",
        "",
        None,
    )
    return {
        "portals": [
            ("a", "a.example", "https://a.example/{slug}?pn={page}"),
            ("b", "b.example", "https://b.example/{slug}"),
        ],
        "search_regions": [
            ("a", "zh", "ZH"),
            ("b", "be{page}", "BE"),
            ("c", "ur", "UR"),
        ],
        "fetched_pages": shuffle_with_duplicates(pages),
        "crawl_requests": shuffle_with_duplicates(
            [make_random_request(page) for page in pages + pages[:120]]
        ),
        "listings": [make_random_listing() for _ in range(260)],
        "raw_listings": shuffle_with_duplicates(
            [make_random_item() for _ in range(300)]
        ),
        "prices": [
            (
                next(unique_ids),
                make_random_url(),
                make_date(rng.randrange(-70, 32, 10)),
                pick(1800, 1850, 0),
            )
            for _ in range(500)
        ],
        "raw_prices": shuffle_with_duplicates(
            [
                (
                    next(unique_ids),
                    make_random_url(),
                    make_date(rng.randrange(20, 55)),
                    pick(*raw_price_values),
                )
                for _ in range(700)
            ]
        ),
        "campaign_raw": records,
        "campaign_lines": lines,
    }
