"""Generate a small random wiki dataset with far more dirty data than a real one.

All of the data, including the malformed XML and JSON, is synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

WORDS = ["apple", "pear", "stone", "river", "étoile", "жук", "the"]
LABELS = ["art", "law", "music", "space"]
CATEGORIES = [
    f"Category:{name}" for name in ["Everything", *"ABCDEFG", "It's", "a\"b'c", "x\\y"]
]
TITLES = [
    "",
    " ",
    "  Apple ",
    "Apple",
    "apple",
    "APPLE",
    "Aple",
    "Appple",
    "Apples",
    "Apple pear",
    "Apple_pear",
    "Apple  _pear",
    "Pear apple",
    "The",
    "The the",
    "Stone & river",
    "a",
    "b",
    "ab",
    "aa",
    "Étoile",
    "Étoile",
    "Жук/река?",
    "𝛺 stone",
    "～ stone",
    "River+100% ~*",
    "007",
    "null",
    "title",
    "# river",
    "Stone|",
    "|Stone",
    "a||b",
    'Say "pear"',
    "Pear's \\",
    "<Stone>",
    "Stone river",
    "River " * 400,
    "River " * 399 + "Rover ",
    *CATEGORIES,
]
HOT_TITLE = "Front Page"

_TIMESTAMP_TYPE = pa.timestamp("us")
_CONTRIBUTOR_TYPE = pa.struct({"username": pa.string(), "id": pa.int64()})
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["fetched_at", "ts", "received_at", "reviewed_at"], _TIMESTAMP_TYPE
    ),
    **dict.fromkeys(["status", "pos"], pa.int32()),
    "vector": pa.list_(pa.float32()),
    "contributor": _CONTRIBUTOR_TYPE,
}


class _WikiGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def usually(self, value, *alternatives):
        return value if self.random() < 0.85 else self.choice(alternatives)

    def title(self):
        return HOT_TITLE if self.random() < 1 / 3 else self.choice(TITLES)

    def several(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def time(self):
        # The first offset is the day North American daylight saving time starts, which skips an hour.
        day_offset = self.pick(
            -266, -31, -8, -7, -1, 0, 0, 0, 1, 7, 8, 30, 31, 37, 38, 70
        )
        minutes = self.pick(0, 30, 60, 90, 120, 150, 180, 1439, self.randint(0, 300))
        jitter = self.usually(0, 1, -1)
        return datetime(2024, 12, 1) + timedelta(
            day_offset, minutes=minutes, microseconds=jitter
        )

    def arrival(self, ts):
        return ts + timedelta(seconds=self.pick(0, 5, 60, 7200, 7201, 900_000, -90_000))

    def element(self, tag, text):
        return self.usually(f"<{tag}>{escape(str(text))}</{tag}>", "", f"<{tag} />")

    def number(self, limit):
        return self.usually(self.randint(1, limit), "x1", "1.0", -3, 2**63, 2**63 - 1)

    def markup(self):
        target = self.title()
        return self.pick(
            f"[[{target}]]",
            f"[[ {target}_#part|shown]]",
            f"[[File:x|[[{target}]]]]",
            "[[#top]]",
            f"[[[{target}]]]",
            "[[open",
            "</page>",
            "text\n",
        )

    def revision(self):
        timestamp = self.pick(
            "2023-11-30T23:59:59Z",
            "2023-12-01T00:00:00Z",
            "2022-03-13T02:30:00Z",
            "2021-01-01T00:00:00Z",
            "2023-02-30T00:00:00Z",
            "2023-1-1T0:0:0Z",
            "unknown",
            "2024-12-01T00:00:00Z",
        )
        contributor = self.element("username", "Ada") + self.element(
            "id", self.number(9)
        )
        elements = [
            self.element("id", self.number(300)),
            self.element("parentid", self.number(300)),
            self.element("timestamp", timestamp),
            self.usually(
                f"<contributor>{contributor}</contributor>",
                '<contributor deleted="deleted" />',
            ),
            self.element("comment", " padded "),
            self.element("model", self.pick("wikitext", "css")),
            self.element("text", " ".join(self.several(self.markup, 5))),
        ]
        return f"<revision>{''.join(elements)}</revision>"

    def record(self):
        redirect_target = escape(self.usually(self.title(), "Nowhere"), {'"': "&quot;"})
        elements = [
            self.element("title", self.usually(self.title(), HOT_TITLE, "Two\nlines")),
            self.element("ns", self.number(2)),
            self.element("id", self.number(40)),
            self.pick(
                "", "", "<redirect />", *[f'<redirect title="{redirect_target}" />'] * 3
            ),
            *(self.revision() for _ in range(self.usually(1, 0, 2, 3))),
            self.usually("", "<comment>", "</text>", "this & that", "&nbsp;"),
        ]
        return "\n".join(["<page>", *elements, "</page>"])

    def page_entry(self):
        def make_category():
            return self.usually(
                {"title": self.choice(CATEGORIES)}, {}, {"title": 5}, None, "x"
            )

        entry = {
            "categories": self.usually(
                self.several(make_category, 5), None, {}, "none"
            ),
            "revisions": self.usually(
                self.several(lambda: self.pick({"revid": 1}, 7), 4), None, 3
            ),
        }
        return self.usually(entry, {}, {"missing": ""}, None, [])

    def document(self, kind):
        def make_view_count():
            return self.usually(self.randint(0, 9), None, "3", 1.5, 2**40, -1)

        def make_article():
            name = self.usually(
                self.title().replace(" ", "_"), None, 4, "Apple pear", "Unwritten"
            )
            return self.usually(
                {"article": name, "views": make_view_count()}, {}, None, 1
            )

        if kind == "pageviews":
            return {
                "items": self.usually(
                    self.several(lambda: {"views": make_view_count()}, 2), None, {}, [1]
                )
            }
        if kind == "top":
            return {
                "items": [
                    {"articles": self.several(make_article, 12)},
                    self.pick(1, {"articles": []}),
                ]
            }
        entries = {
            str(self.randint(-1, 20)): self.page_entry()
            for _ in range(self.pick(0, 1, 1, 1, 3))
        }
        query = self.usually(
            {"pages": entries}, {"pages": entries}, {"pages": [entries]}, [], None
        )
        return {"continue": self.pick(None, None, {"token": "t"}), "query": query}

    def response(self, response_id, kind):
        body = json.dumps(self.document(kind))
        invalid_bodies = [
            None,
            "",
            "<html>",
            body[:-1],
            f"{body} x",
            f"[{body}]",
            "null",
            '{"error":{}}',
            "{}",
        ]
        status = self.usually(200, None, 404, 429, 500, 301)
        return {
            "response_id": response_id,
            "fetched_at": self.time(),
            "status": status,
            "body": self.usually(body, *invalid_bodies),
            "error": None if status else self.pick("timeout", None),
        }

    def view(self):
        ts = self.time()
        return {
            "project": self.pick(
                "simple.pedia", "simple.pedia", "en.pedia", "small.pedia"
            ),
            "access": self.pick("desktop", "mobile-web"),
            "agent": self.pick("user", "user", "spider"),
            "title": self.usually(
                self.title(), None, "Front Pag", "Front Pagee", "Frant Page", "c"
            ),
            "dt": ts.date(),
            "views": self.usually(self.randint(1, 30), None, 0, -2, 10**13),
            "ts": ts,
            "received_at": self.arrival(ts),
        }

    def edit(self, revid):
        ts = self.time()
        contributor = {
            "username": self.pick("Ada", "Bo", None),
            "id": self.pick(1, 1, 2, 3),
        }
        return {
            "revid": revid,
            "parentid": self.usually(revid - 1, None, None, revid, revid + 1, 1, 9999),
            "page_id": self.pick(1, self.randint(2, 5), self.randint(2, 50)),
            "title": self.pick(self.title(), "Apple"),
            "ts": ts,
            "contributor": self.usually(contributor, None, {}),
            "comment": "",
            "sha1": self.pick("a", "b", "c", "d", None),
            "text_bytes": self.usually(self.randint(0, 99), None),
            "received_at": self.arrival(ts),
        }

    def vector(self):
        return [self.randint(-4, 4) / 4 for _ in range(32)]

    def tables(self):
        edits = [self.edit(revid) for revid in range(1, 300)]
        kinds = [self.pick("pageviews", "categories", "revisions") for _ in range(500)]
        return {
            "dump_records": [
                {
                    "record_id": 3 * n,
                    "chunk": f"part-{self.pick(1, 1, 2, 3)}.xml.bz2",
                    "xml": self.record(),
                }
                for n in range(-5, 130)
            ],
            "title_lines": [{"line_no": n, "title": self.title()} for n in range(200)],
            "title_responses": [
                self.response(n, kind) | {"kind": kind, "title": self.title()}
                for n, kind in enumerate(kinds)
            ],
            "top_responses": [
                self.response(n, "top")
                | {
                    "project": self.usually("en.pedia", "simple.pedia"),
                    "access": self.usually("all-access", "desktop"),
                    "dt": date(2024, 11, 26) + timedelta(self.randint(0, 12)),
                }
                for n in range(60)
            ],
            "pageviews": [self.view() for _ in range(1500)],
            "revisions": edits + self.choices(edits, k=30) + [edits[7]] * 150,
            "topic_reviews": [
                {
                    "review_id": n,
                    "title": self.title(),
                    "label": self.usually(self.choice(LABELS[:3]), None, "unlisted"),
                    "reviewed_at": self.time(),
                }
                for n in range(50)
            ],
            "topic_labels": [
                {"label": label, "pos": 9 - 2 * n, "vector": self.vector()}
                for n, label in enumerate(LABELS)
            ],
            "token_vectors": [
                {
                    "token": word,
                    "vector": [0.0] * 32 if word == "the" else self.vector(),
                }
                for word in WORDS
            ],
        }


def write_edge_case_wiki(output_dir: Path, seed: int, empty: bool = False) -> str:
    """Write each table as two Parquet files in random row order. If ``empty``, only the model tables have rows."""
    generator = _WikiGenerator(seed)
    for name, rows in generator.tables().items():
        generator.shuffle(rows)
        table = pa.table(
            {
                column: pa.array(
                    [row[column] for row in rows], _COLUMN_TYPES.get(column)
                )
                for column in rows[0]
            }
        )
        if empty and name not in ("topic_labels", "token_vectors"):
            table = table.slice(0, 0)
        (output_dir / f"{name}.parquet").mkdir()
        pq.write_table(
            table.slice(0, len(table) // 2),
            output_dir / f"{name}.parquet" / "a.parquet",
        )
        pq.write_table(
            table.slice(len(table) // 2), output_dir / f"{name}.parquet" / "b.parquet"
        )
    return str(output_dir)
