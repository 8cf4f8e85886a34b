"""Row-by-row Python reference implementations of jobs that SQL cannot express. HTML is parsed with `html.parser`."""

import hashlib
import math
import re
import statistics
import unicodedata
from collections import Counter
from functools import cache
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np
import pandas as pd

from marquee.functions.text import WHITE_SPACE
from marquee.plans.collection import sql as collection
from marquee.plans.people.sql import MOVIE_CREDIBILITY_SQL
from marquee.plans.signals.sql import REVIEW_VECTOR_SUMS_SQL
from marquee.plans.titles.sql import (
    CREW_NAMES_SQL,
    MATCHED_MOVIES_SQL,
    US_MOVIE_CATALOG_SQL,
)
from tests.support.compare import index_by_key, run_sql
from tests.support.tables import read_table

AMOUNTS = ("budget", "domestic_gross", "worldwide_gross")
TEXT_FIELDS = ("genres", "director_names", "writer_names", "cast_members")


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Element("document")]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag: str) -> None:
        while (
            any(element.tag == tag for element in self.path)
            and self.path.pop().tag != tag
        ):
            pass

    def handle_data(self, data: str) -> None:
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "piece").text = data


def parse_html(markup: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    return builder.path[0]


def find(
    inside: Element | None, tag: str, css_class: str | None = None
) -> list[Element]:
    matches = [] if inside is None else inside.findall(f".//{tag}")
    return [
        node
        for node in matches
        if css_class is None or css_class in node.get("class", "").split()
    ]


def first(elements: list):
    return elements[0] if elements else None


def text(element: Element | None) -> str:
    return "" if element is None else "".join(element.itertext()).strip()


def _parse_integer(value: str | None, bits: int = 64) -> int | None:
    limit = 2 ** (bits - 1)
    is_valid = (
        value
        and re.fullmatch(r"[+-]?[0-9]+", value.strip())
        and -limit <= int(value) < limit
    )
    return int(value) if is_valid else None


def _parse_signed_amount(element: Element | None) -> int | None:
    return _parse_integer(re.sub("[$,]", "", text(element)))


def _parse_date(value: str):
    if not re.fullmatch(r"[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4}", value):
        return None
    parsed = pd.to_datetime(value, format="%b %d, %Y", errors="coerce")
    return None if pd.isna(parsed) else parsed.date()


@cache
def _read_successful_fetches(data_dir: str, kind: str) -> list[dict]:
    rows = [
        row
        for row in read_table(data_dir, "fetch_log")
        if (row["kind"], row["http_status"]) == (kind, 200)
    ]
    return sorted(rows, key=lambda row: (row["fetched_at"], row["fetch_id"]))


def _get_latest_bodies(data_dir: str, kind: str) -> dict[str, str | None]:
    """Return the latest successful response body for each request key, in the order those responses were fetched."""
    bodies = {}
    for row in _read_successful_fetches(data_dir, kind):
        bodies.pop(row["request_key"], None)
        bodies[row["request_key"]] = row["body"]
    return bodies


def budget_listing_ingest(data_dir: str) -> list[dict]:
    rows = []
    for key, body in _get_latest_bodies(data_dir, "budget_list").items():
        table_rows = [
            find(row, "td")
            for row in find(first(find(parse_html(body), "table")), "tr")[1:]
        ]
        for row_no, cells in enumerate(
            [cells for cells in table_rows if len(cells) >= 6], 1
        ):
            raw_amounts = [re.sub("[$,]", "", text(cell)) for cell in cells[3:6]]
            amounts = [
                _parse_integer(raw) if raw.isascii() and raw.isdigit() else None
                for raw in raw_amounts
            ]
            rank = _parse_integer(text(cells[0]).replace(",", ""))
            fields = {"release_date": text(cells[1]), "title": text(cells[2])}
            rows.append(
                {
                    "page_key": key,
                    "row_no": row_no,
                    "list_rank": rank,
                    **fields,
                    **dict(zip(AMOUNTS, amounts)),
                }
            )
    return rows


def budget_listing_upsert(data_dir: str) -> list[dict]:
    latest = {
        (row["title"], row["release_date"]): row
        for row in budget_listing_ingest(data_dir)
    }
    merged, inserts = [], dict(latest)
    for row in read_table(data_dir, "movie_budgets"):
        key = tuple(
            row[name] and row[name].strip() for name in ("title", "release_date")
        )
        inserts.pop(key, None)
        updates = {
            name: value
            for name in AMOUNTS
            if (value := latest.get(key, row)[name]) not in (None, row[name])
        }
        merged.append(
            row | updates | {"change_type": "updated" if updates else "unchanged"}
        )
    merged += [
        row | {"row_id": None, "change_type": "inserted"} for row in inserts.values()
    ]
    columns = ("row_id", "title", "release_date", *AMOUNTS, "change_type")
    return [{name: row[name] for name in columns} for row in merged]


def movie_page_lookup(data_dir: str) -> list[dict]:
    pages = _get_latest_bodies(data_dir, "movie_page")
    rows = []
    for movie in run_sql(MATCHED_MOVIES_SQL, data_dir):
        slug, page_keys = None, []
        if movie["title"] is not None:
            ascii_chars = (
                c for c in unicodedata.normalize("NFKD", movie["title"]) if c.isascii()
            )
            slug = "-".join(
                "".join(
                    c for c in ascii_chars if c.isalnum() or c.isspace() or c in "_-"
                ).split()
            )
            page_keys = (
                [slug, f"{slug}-({movie['release_day'].year})"]
                if movie["release_day"]
                else [slug]
            )
        rows.append(
            {
                "row_id": movie["row_id"],
                "slug": slug,
                "page_key": first([k for k in page_keys if k in pages]),
            }
        )
    return rows


def _extract_movie_facts(page: Element) -> dict:
    label_matchers = {
        "runtime_minutes": lambda label: "running time" in label,
        "genre": lambda label: label == "genre",
        "creative_type": lambda label: "creative type" in label,
        "franchise": lambda label: label == "franchise",
        "production_budget": lambda label: "production budget" in label,
        "production_companies": lambda label: "production/financing" in label
        or "production companies" in label,
        "production_countries": lambda label: label == "production countries",
        "languages": lambda label: label == "languages",
    }
    facts = dict.fromkeys(label_matchers)
    for cells in (find(row, "td") for row in find(page, "tr")):
        if len(cells) >= 2:
            label = re.sub("\xa0", " ", text(cells[0])).replace(":", "").strip().lower()
            if column := first(
                [name for name, matches in label_matchers.items() if matches(label)]
            ):
                facts[column] = ", ".join(map(text, find(cells[1], "a"))) or text(
                    cells[1]
                )
    dollars = (
        first(re.findall(r"(?<=\$)[0-9,]+", facts["production_budget"] or "")) or ""
    )
    minutes = first((facts["runtime_minutes"] or "").split())
    return facts | {
        "production_budget": _parse_integer(dollars.replace(",", "")),
        "runtime_minutes": _parse_integer(minutes, 32),
    }


def _extract_credits(page: Element) -> dict:
    nodes = list(page.iter())

    def find_tables_after(heading: str) -> list[Element]:
        start = first(
            [
                i
                for i, node in enumerate(nodes)
                if node.tag == "piece" and text(node).lower() == heading
            ]
        )
        return (
            []
            if start is None
            else [node for node in nodes[start:] if node.tag == "table"]
        )

    def find_rows_with_links(table: Element | None) -> list[list[Element]]:
        return [
            cells
            for row in find(table, "tr")
            if find(first(cells := find(row, "td")), "a")
        ]

    def join_names(rows: list[list[Element]]) -> str | None:
        return (
            ", ".join(text(find(cells[0], "a")[0]) for cells in rows) if rows else None
        )

    cast_table = first(
        find_tables_after("lead ensemble members")
        + find_tables_after("principal cast")
        + find_tables_after("cast")
    )
    crew_rows = find_rows_with_links(
        first(find_tables_after("production and technical credits"))
    )
    director_rows = [
        cells for cells in crew_rows if text(first(cells[2:])).lower() == "director"
    ]
    return {
        "lead_cast": join_names(find_rows_with_links(cast_table)[:15]),
        "director": join_names(director_rows),
    }


def movie_page_facts(data_dir: str) -> list[dict]:
    return [
        {"page_key": key} | _extract_movie_facts(parse_html(body))
        for key, body in _get_latest_bodies(data_dir, "movie_page").items()
    ]


def movie_page_credits(data_dir: str) -> list[dict]:
    return [
        {"page_key": key} | _extract_credits(parse_html(body))
        for key, body in _get_latest_bodies(data_dir, "movie_page").items()
    ]


def movie_details_collect(data_dir: str) -> list[dict]:
    pages = _get_latest_bodies(data_dir, "movie_page")
    page_keys = index_by_key(movie_page_lookup(data_dir), "row_id", "page_key")
    return [
        {
            "row_id": movie["row_id"],
            "title": movie["title"],
            "page_key": page_keys[movie["row_id"]],
        }
        | {"release_year": movie["release_day"] and movie["release_day"].year}
        | _extract_movie_facts(parse_html(body))
        | _extract_credits(parse_html(body))
        for movie in run_sql(MATCHED_MOVIES_SQL, data_dir)
        if (body := pages.get(page_keys[movie["row_id"]]))
    ]


def movie_details_backfill(data_dir: str) -> list[dict]:
    def is_present(value) -> bool:
        return (
            value > 0
            if isinstance(value, int)
            else bool(value and value.strip(WHITE_SPACE))
        )

    columns = "runtime_minutes genre creative_type franchise production_companies production_countries languages"
    records = index_by_key(movie_details_collect(data_dir), "row_id")
    rows = []
    for movie in read_table(data_dir, "movie_budgets"):
        record, existing = records.get(movie["row_id"], {}), {
            col: movie[col] for col in columns.split()
        }
        filled = {
            col: record[col]
            for col in existing
            if is_present(record.get(col)) and not is_present(existing[col])
        }
        metadata = {
            "row_id": movie["row_id"],
            "page_key": record.get("page_key"),
            "filled_count": len(filled),
        }
        rows.append(existing | filled | metadata)
    return rows


def movie_page_financials(data_dir: str) -> list[dict]:
    pages = _get_latest_bodies(data_dir, "movie_page")

    def extract_financials(key: str | None) -> dict:
        financials = {"page_key": key, "budget": None, "revenue": None}
        for row in find(parse_html(pages.get(key)), "tr"):
            labels = {"budget": "Production Budget", "revenue": "Worldwide Box Office"}
            if column := first(
                [name for name, label in labels.items() if label in text(row)]
            ):
                financials[column] = _parse_signed_amount(first(find(row, "td")[-1:]))
        return financials

    rows = []
    for movie in run_sql(US_MOVIE_CATALOG_SQL, data_dir):
        slug = "-".join(
            re.findall(r"[^\W_]+", re.sub("[:']", "", movie["primary_title"] or ""))
        )
        candidates = (
            [
                extract_financials(slug),
                extract_financials(f"{slug}-({movie['start_year']})"),
            ]
            if movie["primary_title"]
            else []
        )
        with_financials = [
            page for page in candidates if page["budget"] or page["revenue"]
        ]
        rows.append(
            {"tconst": movie["tconst"]}
            | (first(with_financials) or extract_financials(None))
        )
    return rows


def _extract_money_lines(
    page: Element, container_class: str
) -> list[tuple[str, int | None]]:
    lines = find(first(find(page, "div", container_class)), "div", "a-section")
    return [
        (text(line), _parse_signed_amount(first(find(line, "span", "money"))))
        for line in lines
    ]


def _extract_revenues(body: str | None) -> dict:
    markets = ("Domestic", "International", "Worldwide")
    lines = _extract_money_lines(parse_html(body), "performance-summary-table")
    revenues = {
        first([m for m in markets if m in label]): amount
        for label, amount in lines
        if amount is not None
    }
    return {f"{market.lower()}_revenue": revenues.get(market) for market in markets}


def box_office_collect(data_dir: str) -> list[dict]:
    pages = _get_latest_bodies(data_dir, "box_office")
    movies = run_sql(US_MOVIE_CATALOG_SQL, data_dir)
    return [
        {"tconst": movie["tconst"]} | _extract_revenues(pages.get(movie["tconst"]))
        for movie in movies
    ]


def stream_box_office_append(data_dir: str) -> list[dict]:
    return [
        {
            "fetch_id": row["fetch_id"],
            "tconst": row["request_key"],
            "fetched_at": row["fetched_at"],
        }
        | _extract_revenues(row["body"])
        for row in _read_successful_fetches(data_dir, "box_office")
    ]


def box_office_financials(data_dir: str) -> list[dict]:
    rows = []
    for key, body in _get_latest_bodies(data_dir, "box_office").items():
        page, revenue = parse_html(body), None
        for label, amount in _extract_money_lines(page, "performance-summary-table"):
            if "Worldwide" in label or ("Domestic" in label and not revenue):
                revenue = amount
        budgets = [
            amount
            for label, amount in _extract_money_lines(page, "summary-values")
            if "Budget" in label
        ]
        rows.append({"tconst": key, "budget": first(budgets[-1:]), "revenue": revenue})
    return rows


@cache
def financials_backfill(data_dir: str) -> list[dict]:
    sources = {
        "box_office": index_by_key(box_office_financials(data_dir), "tconst"),
        "api": index_by_key(run_sql(collection.API_FINANCIALS_SQL, data_dir), "tconst"),
        "graph": index_by_key(
            run_sql(collection.GRAPH_FINANCIALS_SQL, data_dir), "tconst"
        ),
        "movie_page": index_by_key(movie_page_financials(data_dir), "tconst"),
    }

    def coalesce(tconst: str, column: str) -> dict:
        candidates = [
            (rows.get(tconst, {}).get(column), source)
            for source, rows in sources.items()
        ]
        valid = [
            (float(value), source)
            for value, source in candidates
            if value and (source != "api" or value > 0)
        ]
        return dict(zip((column, f"{column}_source"), first(valid) or (None, None)))

    return [
        {"tconst": tconst} | coalesce(tconst, "budget") | coalesce(tconst, "revenue")
        for tconst in sources["api"]
    ]


def budget_coverage_report(data_dir: str) -> list[dict]:
    movies = index_by_key(run_sql(US_MOVIE_CATALOG_SQL, data_dir), "tconst")
    sources = {
        "box_office": box_office_financials(data_dir),
        "api": run_sql(collection.API_FINANCIALS_SQL, data_dir),
        "backfill": financials_backfill(data_dir),
    }
    counts = {
        source: sum(
            row["tconst"] in movies and row["budget"] is not None for row in rows
        )
        for source, rows in sources.items()
    }
    return [
        {
            "source": source,
            "total_movies": len(movies),
            "with_budget": count,
            "missing_budget": len(movies) - count,
        }
        | {"percent_missing": 100 * (1 - count / len(movies)) if movies else None}
        for source, count in counts.items()
    ]


def _extract_reviews(body: str | None) -> list[dict]:
    def parse_review(article: Element) -> dict:
        summary = first(
            [
                div
                for div in find(article, "div")
                if div.get("data-testid") == "review-summary"
            ]
        )
        lines = map(text, find(first(find(article, "div", "review-body")), "piece"))
        day = _parse_date(text(first(find(article, "li", "review-date"))))
        return {
            "review_day": day,
            "title": text(first(find(summary, "h3"))),
            "body": "\n".join(filter(None, lines)),
        }

    return [
        parse_review(article)
        for article in find(parse_html(body), "article", "user-review-item")
    ]


def complete_page_reviews(data_dir: str) -> list[dict]:
    return [
        {"tconst": key, "article_no": article_no} | review
        for key, body in _get_latest_bodies(data_dir, "review_page").items()
        for article_no, review in enumerate(_extract_reviews(body), 1)
        if review["title"] and review["body"]
    ]


def prerelease_reviews_collect(data_dir: str) -> list[dict]:
    pages = _get_latest_bodies(data_dir, "review_page")
    rows = []
    for movie in run_sql(MATCHED_MOVIES_SQL, data_dir):
        reviews = []
        for review in (
            _extract_reviews(pages.get(movie["tconst"])) if movie["release_day"] else []
        ):
            if (review.pop("review_day") or movie["release_day"]) > movie[
                "release_day"
            ]:
                break
            reviews.append(review)
        ids = {"row_id": movie["row_id"], "tconst": movie["tconst"]}
        rows.append(ids | {"review_count": len(reviews), "reviews": reviews})
    return rows


def crawled_review_texts(data_dir: str) -> list[dict]:
    rows = prerelease_reviews_collect(data_dir)
    for row in rows:
        reviews = row.pop("reviews")
        row["review_texts"] = [
            f"{review['title']}. {review['body']}" for review in reviews
        ]
        row["review_blob"] = "\n".join(
            " ".join(filter(None, (review["title"], review["body"])))
            for review in reviews
        )
        row["has_text"] = bool(row["review_blob"].strip(WHITE_SPACE))
    return rows


def match_rate_report(data_dir: str) -> list[dict]:
    movies = run_sql(MATCHED_MOVIES_SQL, data_dir)
    keywords = {row["keyword"] for row in read_table(data_dir, "search_interest")}
    counts = {
        "title_basics": sum(movie["tconst"] is not None for movie in movies),
        "catalog_movies": len(
            {
                row["row_id"]
                for row in run_sql(MOVIE_CREDIBILITY_SQL, data_dir)
                if row["movie_id"] is not None
            }
        ),
        "movie_page": sum(
            row["page_key"] is not None for row in movie_page_lookup(data_dir)
        ),
        "search_interest": sum(movie["title"] in keywords for movie in movies),
    }
    return [
        {
            "source": source,
            "total_rows": len(movies),
            "matched_rows": count,
            "unmatched_rows": len(movies) - count,
        }
        | {"match_rate": count / len(movies) if movies else None}
        for source, count in counts.items()
    ]


@cache
def regression_dataset(data_dir: str) -> list[dict]:
    def tokenize_names(names: str | None) -> str:
        return " ".join(
            "_".join(name.strip().split(" ")) for name in (names or "").split(",")
        )

    release_days = index_by_key(
        run_sql(collection.API_RELEASE_DATES_SQL, data_dir), "tconst", "release_day"
    )
    casts = index_by_key(
        run_sql(collection.CAST_MEMBERS_COLLECT_SQL, data_dir), "tconst", "cast_members"
    )
    crews = index_by_key(run_sql(CREW_NAMES_SQL, data_dir), "tconst")
    titles = index_by_key(read_table(data_dir, "title_basics"), "tconst")
    return [
        {name: financials[name] for name in ("tconst", "budget", "revenue")}
        | {
            name: _parse_integer(titles[tconst][name], 32)
            for name in ("start_year", "runtime_minutes")
        }
        | {
            name: tokenize_names(crews.get(tconst, {}).get(name))
            for name in ("director_names", "writer_names")
        }
        | {
            "genres": (
                None if titles[tconst]["genres"] == "\\N" else titles[tconst]["genres"]
            )
        }
        | {
            "cast_members": tokenize_names(
                re.sub("""[]['"]""", "", ",".join(casts[tconst]))
            )
        }
        for financials in financials_backfill(data_dir)
        if release_days[tconst := financials["tconst"]]
        and financials["revenue"] is not None
    ]


def _split(row: dict) -> str:
    return (
        "test"
        if hashlib.md5(row["tconst"].encode()).hexdigest()[:4] < "3333"
        else "train"
    )


def train_test_export(data_dir: str) -> list[dict]:
    vector_sums = index_by_key(run_sql(REVIEW_VECTOR_SUMS_SQL, data_dir), "tconst")
    rows = []
    for movie in regression_dataset(data_dir):
        _, count, vector_sum = vector_sums[movie["tconst"]].values()
        review_features = {
            "vector_count": count,
            "review_mean": [element / max(count, 1) for element in vector_sum],
        }
        rows.append(
            {
                "tconst": movie["tconst"],
                "split": _split(movie),
                "revenue": movie["revenue"],
            }
            | review_features
        )
    return rows


def scaled_numeric_features(data_dir: str) -> list[dict]:
    movies = regression_dataset(data_dir)
    rows = [{"tconst": movie["tconst"], "split": _split(movie)} for movie in movies]
    for feature, column in {
        "budget": "budget",
        "runtime": "runtime_minutes",
        "year": "start_year",
    }.items():
        train_values = [movie[column] for movie in movies if _split(movie) == "train"]
        median = (
            statistics.median(filter(None, train_values)) if any(train_values) else None
        )
        if any(train_values):
            imputed = [value or median for value in train_values]
            mean = statistics.fmean(imputed)
            stddev = statistics.pstdev(imputed) or 1
        for row, movie in zip(rows, movies):
            value = movie[column] or median
            row[f"{feature}_filled"] = None if value is None else float(value)
            row[f"{feature}_scaled"] = (
                (value - mean) / stddev if any(train_values) else None
            )
    return rows


def name_tfidf(data_dir: str, max_terms: int = 5000) -> list[dict]:
    movies, rows = regression_dataset(data_dir), []
    stop_words = "an and as at by for in of on or the to".split()
    for field in TEXT_FIELDS:
        doc_tokens = [
            re.findall(r"\w\w+", (movie[field] or "").lower()) for movie in movies
        ]
        term_freqs = [
            Counter(token for token in tokens if token not in stop_words)
            for tokens in doc_tokens
        ]
        train_freqs = [
            tf for tf, movie in zip(term_freqs, movies) if _split(movie) == "train"
        ]
        corpus_freq = Counter(term for tf in train_freqs for term in tf.elements())
        doc_freq = Counter(term for tf in train_freqs for term in tf)
        vocabulary = sorted(
            corpus_freq, key=lambda term, counts=corpus_freq: (-counts[term], term)
        )[:max_terms]
        idf = {
            term: math.log((1 + len(train_freqs)) / (1 + doc_freq[term])) + 1
            for term in vocabulary
        }
        for tf, movie in zip(term_freqs, movies):
            tfidf = {
                term: count * idf[term] for term, count in tf.items() if term in idf
            }
            doc_key = {"tconst": movie["tconst"], "field_name": field}
            rows += [
                doc_key
                | {"term": term, "weight": tfidf[term] / math.hypot(*tfidf.values())}
                for term in tfidf
            ]
    return rows


def compute_exact_ridge_predictions(data_dir: str) -> pd.DataFrame:
    """Return the `train_test_export` rows with the closed-form ridge regression prediction in an `exact` column."""
    movies = pd.DataFrame(train_test_export(data_dir)).set_index("tconst")
    is_train = (movies["split"] == "train").to_numpy()
    tfidf = pd.DataFrame(name_tfidf(data_dir)).pivot(
        index="tconst", columns=["field_name", "term"], values="weight"
    )
    numeric = (
        pd.DataFrame(scaled_numeric_features(data_dir))
        .filter(like="_scaled")
        .astype(float)
    )
    review_means = np.stack(movies["review_mean"])
    stddevs = review_means[is_train].std(axis=0)
    features = np.hstack(
        [
            tfidf.reindex(movies.index),
            numeric,
            review_means / np.where(stddevs > 0, stddevs, 1),
        ]
    )
    features = np.nan_to_num(features) - np.nan_to_num(features)[is_train].mean(axis=0)
    revenue = movies["revenue"].to_numpy()[is_train]
    kernel = features @ features[is_train].T
    dual_coefs = np.linalg.solve(
        kernel[is_train] + np.eye(len(revenue)), revenue - revenue.mean()
    )
    return movies.assign(exact=kernel @ dual_coefs + revenue.mean())
