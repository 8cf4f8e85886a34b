"""Generate small raw tables of edge cases, skewed so that one hot key per table has about a third of the rows.

All titles, names, reviews and corrupted pages are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from html import escape
from pathlib import Path

from tests.support.tables import (
    CRAWL_START,
    bindings,
    render_box_office_page,
    render_html_table,
    review_page,
    write_tables,
)

TITLES = [
    "Heat",
    " heat ",
    "HEAT\xa0",
    "Élan",
    "Elan",
    "",
    " ",
    None,
    "\\N",
    "O'Hara: Part ½",
    "Two\r\nLines",
    '"Lone',
    "back\\slash\\",
    "日本語",
    "ﬁn",
    "🍿 Night",
    "A_B",
    "?!",
    "#1",
    "nan",
    "Tab\tbed",
    "Salt & Pepper, Jr.",
    "Tide",
]
NAMES = [
    "Ann Lee",
    "ann lee",
    "Bo O'Ek",
    'Cy "None" True',
    "Di\xa0Fox",
    "Ed Gray, Jr.",
    "",
    " ",
    None,
    "Zoë \\x41",
    "[Flo]",
    "𝔊us Ha",
    "ｚed",
    "of-the-Sea",
    "I. J.",
    "Line\nBreak",
    "Both ' and \"",
]
MALFORMED_DATES = [
    None,
    "",
    "Unknown",
    "2019",
    "may 5, 2019",
    " May 5, 2019",
    "May 5, 2019\n",
    "Feb 30, 2019",
    "2019-02-30",
    "2019-1-5",
    "0000-01-01",
    "June 5, 2019",
    "2019-05-05T00:00:00",
    "May 005, 2019",
]
BOUNDARY_DATES = [
    "Jan 1, 1990",
    "1991-01-01",
    "2026-01-01",
    "Jan 02, 2026",
    "1582-10-10",
    "9999-12-31",
    "Dec 31, 2019",
]
NUMBERS = [
    None,
    "",
    "0",
    " 7.0\t",
    "1e3",
    "-5",
    "+.5",
    "NaN",
    "1,200",
    "Infinity",
    "1e999",
    "0x10",
    "1d",
    "٣",
]
MONEY = [
    "$1,000",
    "&nbsp;$25",
    "$0",
    "-",
    "",
    "-$5",
    "$1.5 million",
    "$ 7",
    "$99999999999999999999",
    "+3",
    "$70,000",
]
LISTS = [
    None,
    "",
    " , ",
    "Action",
    "action",
    "Drama, Action",
    "English,English",
    " Adventure\xa0,",
    "count",
    "A.`b`",
]
BROKEN_BODIES = [
    None,
    "",
    "<html><p>Back soon</p></html>",
    '{"results": {"bindings": [',
    "{} x",
    "<table><tr><td",
]

TITLE_IDS = [f"tt{i}" for i in range(90)]
PERSON_IDS = [f"nm{i}" for i in range(22)]
API_IDS = [2**40 + i for i in range(40)]
MOVIE_IDS = [2**33 + i for i in range(30)]


class _EdgeCaseGenerator(random.Random):
    def hot(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, default, alternatives: list):
        return default if self.random() < 0.75 else self.choice(alternatives)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def sparse(self, **fields) -> dict:
        return {
            name: self.mostly(value, [value, None])
            for name, value in fields.items()
            if self.random() < 0.9
        }

    def day(self) -> date:
        return date(
            self.choice([2017, 2019, 2019]), self.choice([4, 11]), 15
        ) + timedelta(self.randrange(40))

    def date_text(self, iso_share: float = 0.3) -> str | None:
        day = self.day()
        formatted = (
            day.isoformat()
            if self.random() < iso_share
            else f"{day:%b} {day.day}, {day.year}"
        )
        return self.mostly(formatted, MALFORMED_DATES + BOUNDARY_DATES)

    def title_name(self) -> str | None:
        return self.hot(TITLES + [f"Film {i}" for i in range(12)])

    def budget_row(self, index: int) -> dict:
        budget = self.randrange(1, 40) * 10**6
        columns = (
            "genre",
            "creative_type",
            "franchise",
            "production_companies",
            "production_countries",
            "languages",
        )
        return {
            "row_id": index * 7919 - 5000,
            "list_rank": self.mostly(index, [None]),
            "release_date": self.date_text(),
            "title": self.title_name(),
            "budget": self.mostly(budget, [None, 0, -1, 1, budget]),
            "domestic_gross": self.mostly(1000, [None, 0]),
            "worldwide_gross": self.mostly(
                self.randrange(5 * budget), [None, 0, -1, -9, 2 * budget]
            ),
            "runtime_minutes": self.mostly(
                self.randrange(80, 130), [None, None, 0, -3, 2**31 - 1]
            ),
            **{name: self.hot(LISTS) for name in columns},
        }

    def title_row(self, tconst: str) -> dict:
        edge_cases = [
            None,
            "\\N",
            "",
            " 2018 ",
            "+2016",
            "20??",
            "2018.0",
            "99999999999",
            "0",
            "-2147483648",
            "2014",
            "2026",
        ]
        return {
            "tconst": tconst,
            "title_type": self.mostly("movie", ["movie", "Movie", "short", "\\N"]),
            "primary_title": self.title_name(),
            "is_adult": self.choice(["0", "1", "2", " 1", "", "\\N", None]),
            "start_year": self.mostly(str(self.randint(2015, 2025)), edge_cases),
            "runtime_minutes": self.mostly(str(self.randint(60, 150)), edge_cases),
            "genres": self.choice([*LISTS, "\\N", "Sci-Fi,Drama,"]),
            "average_rating": self.choice([None, float("nan"), 4.9, 5.0, 7.0, 8.5]),
            "num_votes": self.choice([None, 999, 1000, 10000, 10001]),
        }

    def id_list(self) -> str | None:
        ids = [
            self.hot([*PERSON_IDS, "nm404", "", " nm1"])
            for _ in range(self.randint(1, 4))
        ]
        return self.mostly(",".join(ids), [None, "\\N", ""])

    def catalog_row(self) -> dict:
        return {
            "movie_id": self.hot([*MOVIE_IDS, None]),
            "title": self.title_name(),
            "release_date": self.date_text(iso_share=0.95),
            "revenue": self.mostly(str(self.randrange(10**8)), NUMBERS),
            "vote_average": self.mostly(str(self.randint(50, 90) / 10), NUMBERS),
            "vote_count": self.mostly(str(self.randrange(50)), NUMBERS),
        }

    def credit_list(self) -> str | None:
        def make_credit() -> dict:
            index = self.hot(range(len(NAMES)))
            job = self.choice(["Director", "Director", "director", "Writer"])
            person_id = self.mostly(
                2**62 + index if index == 3 else index, [index, "7", 1.5, True, 2**70]
            )
            name = self.mostly(NAMES[index], NAMES)
            return self.sparse(
                note="x, 'id': 9", id=person_id, name=name, job=job, ok=False
            )

        literal = repr(self.some(make_credit, 5))
        return self.mostly(
            literal,
            [
                literal,
                None,
                "",
                literal[:-2],
                literal + " x",
                "{'id': 1}",
                "[{'id': null}]",
            ],
        )

    def review_row(self, index: int) -> dict:
        vector = [self.randint(-8, 8) / 64 for _ in range(384)]
        invalid_vectors = [
            [*vector[1:], value]
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ]
        day = date(2017, 3, 1) + timedelta(index * 4 if self.random() < 0.9 else 0)
        return {
            "review_id": index * 3 - 40,
            "tconst": self.hot(TITLE_IDS),
            "review_date": self.mostly(
                f"{day:%b %d, %Y}", [*MALFORMED_DATES, "2030-01-01"]
            ),
            "title": self.choice([None, "", " ", "Fine", "Loud, long"]),
            "body": self.choice(
                [None, "", "One line.\nAnother.", " padded ", "word " * 300]
            ),
            "embedding": self.mostly(
                vector, [None, [], vector[1:], [*vector, 0.0], *invalid_vectors]
            ),
        }

    def edit_row(self, rev_id: int) -> dict:
        day = self.choice(
            [
                self.day(),
                date(2025, 11, 30),
                date(2025, 12, 1),
                date(2025, 12, 31),
                date(2026, 1, 1),
            ]
        )
        time_of_day = self.choice(
            [timedelta(0), timedelta(hours=12), timedelta(days=1, microseconds=-1)]
        )
        return {
            "rev_id": rev_id,
            "article": self.title_name() or "",
            "edited_at": datetime(day.year, day.month, day.day) + time_of_day,
            "editor": self.hot([*NAMES, "Unknown"]),
            "size_bytes": self.mostly(self.randrange(9000), [None]),
        }

    def people_table(self, max_rows: int) -> str:
        def make_row() -> list[str]:
            name = escape(self.choice(NAMES) or "")
            cells = [
                self.mostly(f'<b><A href="/p?a>b"> {name}</A></b><a>Other</a>', [name]),
                "&nbsp;",
            ]
            return self.mostly(
                [*cells, self.choice([" DIRECTOR\xa0", "Director", "Co-Director"])],
                [cells, []],
            )

        return render_html_table(*self.some(make_row, max_rows))

    def movie_page(self) -> str:
        labels = [
            "<b>Running&nbsp;Time:</b>",
            " GENRE: ",
            "Sub-genre",
            "Creative Type:",
            "Franchise",
            "Production Budget:",
            "Production/Financing Companies",
            "Production Companies:",
            "Production Countries",
            "Languages:",
            "Worldwide Box Office",
            "Running Time and Production Budget",
            "Production&nbsp;Budget",
        ]
        values = [
            *MONEY,
            "98 minutes",
            "98&nbsp;minutes",
            "about 98",
            "<a>X</a> / <a> Y </a>",
            "<a></a>Z",
            "$, or $5",
        ]
        facts = self.some(
            lambda: [self.choice(labels), *self.some(lambda: self.choice(values), 2)],
            16,
        )
        headings = [
            "Cast",
            "PRINCIPAL CAST",
            " Lead Ensemble Members ",
            "Supporting Cast",
        ]
        headings.append("Production and Technical Credits")
        sections = self.some(
            lambda: f"<h3>{self.choice(headings)}</h3>"
            + self.mostly(self.people_table(24), [""]),
            5,
        )
        hidden_html = "<!-- <table><tr><td>Genre</td><td>No</td></tr></table> --><script>t = '<table>Cast'</script>"
        return (
            hidden_html
            + self.mostly(
                render_html_table(*facts),
                [render_html_table(["Outer", render_html_table(*facts)])],
            )
            + "".join(sections)
        )

    def listing_page(self, budgets: list[dict]) -> str:
        def make_row() -> list[str]:
            movie = self.choice(budgets[:25])
            rank = self.choice(["1,001", " 7 ", "-2", "n/a"])
            cells = [rank, movie["release_date"] or "", escape(movie["title"] or "New")]
            return cells + self.choices(MONEY, k=self.choice([2, 3, 3, 3, 4]))

        return render_html_table(*self.some(make_row, 14)) + render_html_table(
            make_row(), make_row()
        )

    def body(self, kind: str, budgets: list[dict]) -> str | dict:
        def make_line(labels: list[str]) -> tuple:
            return self.choice(labels), self.mostly(
                self.choice([*MONEY, None]), [f"${self.randrange(10**7):,}"]
            )

        def make_match() -> dict:
            return {
                **self.sparse(id=self.hot(API_IDS)),
                "release_date": self.date_text(iso_share=1),
            }

        def make_review() -> dict:
            details = self.sparse(rating=self.choice([4, 7.5]))
            created_at = self.choice(["2020-01-02T03:04:05Z", "", "Today"])
            author = self.choice(NAMES)
            content = self.title_name()
            return self.sparse(
                author=author,
                author_details=details,
                created_at=created_at,
                content=content,
            )

        def make_fact() -> dict:
            properties = ("actor", "director", "company", "genre", "rating")
            labels = {f"{name}Label": self.choice(NAMES) for name in properties}
            numeric_fields = {
                "budget": self.choice(NUMBERS),
                "runtime": self.choice([*NUMBERS, "-1.9", "1e12"]),
            }
            return self.sparse(**labels, **numeric_fields, date=self.date_text())

        def make_release() -> dict:
            place = self.choice(
                ["United States", "UNITED STATES", " United States", "Elsewhere"]
            )
            return self.sparse(
                tconst=self.hot(TITLE_IDS[:15]),
                releaseDate=self.date_text(1),
                placeLabel=place,
            )

        def make_page_views() -> dict:
            timestamps = [
                "2025113000",
                "2025120100",
                "2025123123",
                "2026010100",
                "2025113100",
                "2025120124",
                "20251201",
            ]
            return self.sparse(
                timestamp=self.choice(timestamps),
                views=self.mostly(self.randrange(99), [1.5, -1]),
            )

        def make_revision() -> dict:
            malformed_timestamps = [
                "2025-02-30T00:00:00Z",
                "2025-03-09 02:30:00",
                "2025-03-09T24:00:00Z",
            ]
            timestamp = self.mostly("2025-03-09T02:30:00Z", malformed_timestamps)
            revid = self.randint(390, 420)
            return self.sparse(
                revid=revid,
                timestamp=timestamp,
                user=self.choice(NAMES),
                size=self.randrange(99),
            )

        texts = [None, "", " A &amp; B ", "One<br/> <br>two <i>three</i>"]
        markets = [
            "Domestic (<i>60%</i>)",
            "International",
            "Worldwide",
            "worldwide",
            "Worldwide less Domestic",
        ]
        amounts = [0, -4, self.randrange(10**8), self.randrange(10**8)]
        return {
            "budget_list": lambda: self.listing_page(budgets),
            "movie_page": self.movie_page,
            "box_office": lambda: render_box_office_page(
                self.some(lambda: make_line(markets), 5),
                self.some(lambda: make_line(["Budget", "budget", "Opening"]), 3),
            ),
            "review_page": lambda: review_page(
                *self.some(lambda: (self.date_text(0), *self.choices(texts, k=2)), 6)
            ),
            "find": lambda: self.sparse(
                movie_results=self.some(make_match, 5),
                tv_results=self.some(make_match, 1),
            ),
            "movie": lambda: self.sparse(
                title=self.title_name(),
                release_date="soon",
                vote_average=7,
                vote_count=3,
                budget=self.choice(amounts),
                revenue=self.choice(amounts),
            ),
            "movie_reviews": lambda: self.sparse(
                total_pages=self.randint(2, 5), results=self.some(make_review, 3)
            ),
            "graph_facts": lambda: bindings(*self.some(make_fact, 4)),
            "graph_money": lambda: bindings(
                *self.some(
                    lambda: self.sparse(
                        budget=self.choice(NUMBERS), revenue=self.choice(NUMBERS)
                    ),
                    3,
                )
            ),
            "graph_dates": lambda: bindings(*self.some(make_release, 12)),
            "page_views": lambda: {"items": self.some(make_page_views, 12)},
            "revisions": lambda: {
                "query": {
                    "pages": {
                        page: self.sparse(revisions=self.some(make_revision, 4))
                        for page in ("9", "1")
                    }
                }
            },
        }[kind]()

    def fetch_log(self, budgets: list[dict]) -> list[dict]:
        slugs = [
            "Heat",
            "heat",
            "Elan",
            "Élan",
            "",
            "OHara-Part-12",
            "OHara-Part-½",
            "Two-Lines",
            "日本語",
            "fin",
            "A_B",
        ]
        slugs += [f"Film-{i}" for i in range(12)]
        articles = [title for title in TITLES if title is not None]
        keys_by_kind = {
            "budget_list": [str(rank) for rank in range(1, 300, 25)],
            "movie_page": [
                slug + year for slug in slugs for year in ("", "-(2017)", "-(2019)")
            ],
            "movie": [str(api_id) for api_id in API_IDS],
            "movie_reviews": [
                f"{api_id}/{page}"
                for api_id in API_IDS[:12]
                for page in (1, 2, 3, 4, 0, "01")
            ],
            "graph_dates": [f"batch-{i}" for i in range(9)],
            "page_views": articles,
            "revisions": articles,
            **dict.fromkeys(
                ("box_office", "review_page", "find", "graph_facts", "graph_money"),
                TITLE_IDS,
            ),
        }
        rows = []
        for kind, request_keys in keys_by_kind.items():
            sampled_keys = [
                key
                for key in request_keys
                for _ in range(self.choice([0, 1, 1, 1, 2, 2, 3]))
            ]
            for key in sampled_keys + request_keys[:1] * (len(sampled_keys) // 2):
                body = self.body(kind, budgets)
                text = json.dumps(body) if isinstance(body, dict) else body
                rows.append(
                    {
                        "kind": kind,
                        "request_key": key,
                        "fetched_at": CRAWL_START + timedelta(self.randrange(3)),
                        "http_status": self.mostly(200, [200, 200, 404, 503]),
                        "body": (
                            text if self.random() < 0.9 else self.choice(BROKEN_BODIES)
                        ),
                    }
                )
        self.shuffle(rows)
        return [{"fetch_id": fetch_id, **row} for fetch_id, row in enumerate(rows)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + [self.hot(rows) for _ in range(len(rows) // 2)]
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write the edge-case tables to `data_dir` and return its path."""
    gen = _EdgeCaseGenerator(seed)
    budgets = [gen.budget_row(i) for i in range(240)]
    titles = [gen.title_row(tconst) for tconst in TITLE_IDS]
    titles[0] |= {
        "title_type": "movie",
        "primary_title": TITLES[0],
        "start_year": "2019",
    }
    interest_by_key = {
        (
            gen.title_name() or "",
            gen.day() - timedelta(20),
            CRAWL_START + timedelta(gen.randrange(4)),
        ): value
        for value in gen.choices([None, *range(0, 101, 10)], k=1200)
    }
    return write_tables(
        data_dir,
        movie_budgets=budgets,
        title_basics=titles,
        title_crew=[
            {"tconst": id, "directors": gen.id_list(), "writers": gen.id_list()}
            for id in TITLE_IDS[:80]
        ],
        title_akas=[
            {
                "title_id": tconst,
                "seq_no": seq_no,
                "title": gen.title_name(),
                "region_code": gen.mostly("US", ["us", "\\N", None]),
                "is_original_title": gen.choice(["0", "1", "\\N", None]),
            }
            for tconst in TITLE_IDS
            for seq_no in gen.sample(
                range(-1, 200), 90 if tconst == TITLE_IDS[0] else 2
            )
        ],
        title_principals=[
            {
                "tconst": tconst,
                "seq_no": seq_no,
                "nconst": gen.hot([*PERSON_IDS, "nm404"]),
                "category": gen.choice(["actor", "actress", "Actor", "director", None]),
            }
            for tconst in TITLE_IDS
            for seq_no in gen.sample(
                range(200), 120 if tconst == TITLE_IDS[0] else gen.randrange(6)
            )
        ],
        name_basics=[
            {"nconst": id, "primary_name": gen.choice([*NAMES, "\\N"])}
            for id in PERSON_IDS
        ],
        catalog_movies=gen.with_copies([gen.catalog_row() for _ in range(420)]),
        catalog_credits=gen.with_copies(
            [
                {
                    "movie_id": gen.hot(MOVIE_IDS),
                    "cast_list": gen.credit_list(),
                    "crew_list": gen.credit_list(),
                }
                for _ in range(60)
            ]
        ),
        fetch_log=gen.fetch_log(budgets),
        user_reviews=gen.with_copies([gen.review_row(i) for i in range(300)]),
        search_interest=gen.with_copies(
            [
                {
                    "keyword": keyword,
                    "interest_date": day,
                    "fetched_at": fetched_at,
                    "interest": value,
                }
                for (keyword, day, fetched_at), value in interest_by_key.items()
            ]
        ),
        page_edits=gen.with_copies([gen.edit_row(i) for i in range(400)]),
    )
