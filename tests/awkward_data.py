"""A small dataset of edge cases. All of it is synthetic, including the corrupted text."""

import json
import math
from datetime import date, datetime

from tests.support import catalog_row, page

NBSP = " "

_AMOUNTS = [
    "$21.5 million",
    f"US${NBSP}1.5{NBSP}Billion",
    ["$3 millon", "(US)"],
    "$5–7 million",
    "$9 million (1999–2000)",
    "$12[3] million",
    "$1,234,567 million",
    "$1,234 million",
    "$1.234.567",
    "$2 million\n1999-2000",
    "$2 million\r1999-2000",
    "£3 million",
    "",
    [],
    '["$4 million"]',
    5_000_000,
    None,
]
_DATES = [
    "July 11, 1990",
    [f"July{NBSP}21,{NBSP}1997", "(", "1997-07-21", ")"],
    "1990,07,11",
    "1990🎬07🎬11",
    "1990-13-11",
    "11 July 1990",
    "July 4, 1990",
    "February 30, 1990",
    "1676",
    "May 2262",
    "TBA",
    1990,
    None,
]
_RUNNING_TIMES = [
    "102 minutes",
    "102 minutes\n",
    "1h 42m",
    ["90–95 min"],
    "1.5 hours",
    "Minutes",
    "",
    95,
    None,
]

_RECORDS = [
    *(
        page(
            number,
            **{
                "Box office": amount,
                "Budget": _AMOUNTS[-number],
                "Release date": _DATES[number % len(_DATES)],
                "Running time": _RUNNING_TIMES[number % len(_RUNNING_TIMES)],
                "Language": ["English", ["English"], ["French", "English"], None][
                    number % 4
                ],
                "Starring": (
                    [f"Actor {number}", f"Actor {number + 1}"] if number < 6 else []
                ),
            },
        )
        for number, amount in enumerate(_AMOUNTS, start=1)
    ),
    page(1),
    page(1, title="Another cut", Country="Nowhere", Budget=None),
    page("00000019", url="https://pages.example/2"),
    page(20, **{"Released": "2006", "Release Date": "1950", "Release date": "1951"}),
    page(
        21,
        **{
            "Released": None,
            "Original release": "2006",
            "Length": None,
            "Running time": "9 m",
        },
    ),
    page(
        22,
        **{
            "Release date": "1996",
            "Story by": "A",
            "Written by": None,
            "Writer(s)": "B",
        },
    ),
    page(23, **{"Directed by": [" Bo ", "", "Cy, Jr.", "Bo", "bo"], "Starring": "Bo"}),
    page(
        24,
        **{"Directed by": ["Bo", "Cy, Jr."], "Starring": ["Zoë 🎬", 'The "Kid"', "Bo"]},
    ),
    page(
        25,
        **{
            "Directed by": None,
            "Director": "Lost",
            "Arabic": "",
            "French": None,
            "title": 25,
        },
    ),
    page(
        26,
        **{
            "Arabic": ["فيلم"],
            "McCune–Reischauer": "Yŏnghwa",
            "arabic": "x",
            "url": "",
        },
    ),
    page(
        27,
        **{"Productioncompany ": "P", "Productioncompany": "Q", "pos": "1", "url": ""},
    ),
    page(28, **{"": "no name", "a.b`c": "d", "it's ${env:HOME}\\": "e", "fields": "f"}),
    page(29, imdb_link=None, title=" film 3x (2001 film) ", Released="2001"),
    page(30, imdb_link=["tt0000030"], title="Film 4", Released="2002"),
    page(31, imdb_link="tt123", title="Fi🎬lm 5", Released="1999"),
    page(32, **{"No. of episodes": None}),
    {"Director": "Di", "title": "ab", "Release date": "2000"},
    {"Director": "Di", "title": " (film)", "Release date": "2000"},
    {"url": "https://pages.example/person", "Arabic": 7},
    {},
]
_MALFORMED_PAGES = [
    None,
    "",
    "null",
    "[]",
    f"[{json.dumps(page(40))}]",
    json.dumps(page(41))[:-9],
    json.dumps(page(42)) + " and more",
    json.dumps(page(43)) * 2,
    json.dumps(page(44)) + "]",
    str(page(45)),
]
_PAGES = [
    json.dumps(r, ensure_ascii=i % 2 == 0) for i, r in enumerate(_RECORDS)
] + _MALFORMED_PAGES

_DRAMA = "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': \"Kids' Own\"}, {'id': 1, 'name': 'Drama'}]"
_CATALOG = [
    *(
        catalog_row(n, budget="0", revenue="0", runtime="0.0", genres=_DRAMA)
        for n in range(1, 12)
    ),
    *(catalog_row(n, original_language="en", revenue=f"{n}e6") for n in range(1, 18)),
    catalog_row(1, original_language="en", revenue="1e6"),
    catalog_row(2, id=" +3 ", original_language="", overview="  "),
    catalog_row(20, release_date="1953-08-28"),
    catalog_row(
        21, release_date="1953-08-28", title="", overview="Ships at sea", genres="[]"
    ),
    catalog_row(22, release_date="1964-12-31", title=None, video="True"),
    catalog_row(
        23, id="", release_date=" ", popularity=None, video=None, revenue="n/a"
    ),
    catalog_row(
        24, id="9000000000", runtime=".5", vote_count="7.0", vote_average="1E1"
    ),
    catalog_row(25, belongs_to_collection="{'name': '', 'name':  'x', 'name': 'a\nb'}"),
    catalog_row(26, imdb_id="0", title="", overview="Ships and storms", genres=_DRAMA),
    catalog_row(27, imdb_id="0", title="Z"),
    catalog_row(28, imdb_id=None),
    catalog_row(50, budget=None),
    catalog_row(50, budget=" ", id="9223372036854775808", popularity="NaN"),
    catalog_row(50, budget="1.0", release_date="2001-02-29"),
    catalog_row(50, budget="7\n", release_date="2001-2-3"),
    catalog_row(28, budget="\t7", release_date="0000-01-01"),
    catalog_row(27, adult="True", budget="junk"),
    catalog_row(27, adult=" False"),
    catalog_row(27, adult=None),
    catalog_row(27, adult="the rest of a torn line", id="2012-09-29"),
    {"adult": "True", "id": "70", "overview": "A head without its tail"},
    {"adult": "True", "id": "71"},
    {
        "adult": "",
        "belongs_to_collection": "1.5",
        "popularity": "Mended",
        "release_date": "12",
    },
    {"adult": "A tail without its head"},
]


def _make_update(update_id: int, day: int, film_id: int, **overrides: object) -> dict:
    exported_at = datetime(2024, 3, day, 2, 30)
    return {
        "update_id": update_id,
        "exported_at": exported_at,
        **catalog_row(film_id, **overrides),
    }


_UPDATES = [
    _make_update(1, 10, 1, title="Newest"),
    _make_update(1, 10, 1, title="Newest"),
    _make_update(2, 9, 1, title="Stale"),
    _make_update(3, 5, 4, title="Tied, earlier"),
    _make_update(4, 5, 4, title=None, budget="0"),
    _make_update(5, 8, 5, adult="True", budget="junk"),
    _make_update(6, 7, 5, title="Must stay removed"),
    _make_update(7, 1, 6, adult="True"),
    _make_update(8, 2, 6, title="Back again"),
    _make_update(9, 1, 26, id="260"),
    _make_update(10, 1, 7, imdb_id="tt0000999"),
    _make_update(11, 1, 8, original_language="en", revenue="8e6"),
    _make_update(
        12, 1, 9, original_language="en", revenue="9e6", popularity="1.5000000000001"
    ),
    _make_update(13, 9, 10, budget="junk"),
    _make_update(13, 9, 10, budget="junk"),
    _make_update(14, 9, 10, adult="maybe"),
    _make_update(15, 9, 10, id=None),
    _make_update(16, 9, 99, adult="True"),
    _make_update(17, 3, 6, title="Back again"),
]

_FEBRUARY = date(2021, 2, 1)
_MARCH = date(2021, 3, 15)
_MUCH_LATER = date(2024, 1, 1)
_NEW_YEAR = 1_609_459_200
_RATINGS = [
    *(
        (user, 1, user % 10 / 2 + 0.5, _NEW_YEAR + user, _FEBRUARY)
        for user in range(60)
    ),
    *(
        (user, 2, 5.0, _NEW_YEAR + 86_400 * (user // 25 * 28), _MARCH)
        for user in range(55)
    ),
    *(
        (user, film, 3.0, _NEW_YEAR, _FEBRUARY)
        for user in range(4)
        for film in range(3, 6 + user)
    ),
    *(
        (70, 20, 1.0, _NEW_YEAR + offset, _MARCH)
        for offset in (0, 0, 1800, 3601, 7000, 5400)
    ),
    (1, 1, 1.0, _NEW_YEAR + 1, _MARCH),
    (1, 1, 4.0, _NEW_YEAR + 1, _FEBRUARY),
    (2, 1, 0.5, _NEW_YEAR - 1, _MUCH_LATER),
    (2, 9, 4.5, 1_730_000_000, _MUCH_LATER),
    (2**40, 9_000_000_000, 2.25, 0, _FEBRUARY),
    (71, 26, 0.0, -1, _FEBRUARY),
    (71, 77, 2.0, -1, _FEBRUARY),
    (71, 77, math.nan, _NEW_YEAR * 1000, _FEBRUARY),
    (71, 77, math.nan, _NEW_YEAR * 1000, _MARCH),
    (72, 3, 5.5, None, _FEBRUARY),
    *(
        (73, 3, 2.0, e, _MARCH)
        for e in (-9_246_096_001, -9_246_096_000, 9_246_182_399, 2**63 - 1)
    ),
    (None, 78, 3.0, _NEW_YEAR, _FEBRUARY),
    (74, None, 3.0, _NEW_YEAR, _FEBRUARY),
    (None, None, None, None, _MARCH),
    (None, None, None, None, _MUCH_LATER),
]

_SCRAPE_FILES = [
    json.dumps(
        [
            page(1, title="Too late"),
            None,
            "{}",
            [page(60)],
            3,
            page(61, Budget="$1,000"),
            {},
        ]
    ),
    json.dumps([page(61), page(62, Rating=None, Starring=[], title=["Zoë"])], indent=2),
    "[]",
    " [ ] ",
    None,
    "",
    json.dumps(page(63)),
    json.dumps([page(64), page(65)])[:-20],
    json.dumps([page(66)]) * 2,
]
_CATALOG_FILES = [
    'id,title,extra,adult\n1,"A, ""B""\r\nC\\",x,False\n\n2,NA, ,""\n3\n4,a,b,c,d\n,,,\n""\n',
    '\r\n"adult",overview,id\r\nFalse,"' + "long, " * 20_000 + '",5\r\n\r\nTrue,"""",6',
    "imdb_id,budget,adult,id\ntt0000061,0,False,2\ntt0000061,0,False,2\ntt0000062,junk,True,\n",
    "adult,budget,id,release_date\nFalse,1,1,2001-02-29\nFalse,2,x,\nFalse,3,y,\nFalse,4,4,\n",
    "Title,id \nx,y\n",
    "id,title\n",
    "",
    None,
]
_RATING_LINES = [
    "userId,movieId,rating,timestamp\r",
    "1,2,3.5,4\r",
    ' "1" , +2 ,"-3",""',
    ",,,",
    "userId,movieId,rating,timestamp",
    "",
    "\r",
    None,
    " ",
    "1;2;3.5;4",
    '1,2,"3,5",4',
    "1,2,NaN,4",
    "1,2,1e0,4",
    "1.0,2,3,4",
    '1," 2",3,4',
    '1,",3,4',
    "1,2,3,9223372036854775808",
    "1,2,3,4\r\r",
]
_NUMBERED_LINES = [
    (7, line_no, text) for line_no, text in enumerate(_RATING_LINES, start=1)
]

TABLES = {
    "infoboxes": [(2**33 + 3 * index, text) for index, text in enumerate(_PAGES)][::-1],
    "film_catalog": [{"pos": 2 * index, **row} for index, row in enumerate(_CATALOG)][
        ::-1
    ],
    "ratings": _RATINGS,
    "catalog_updates": _UPDATES,
    "infobox_files": list(enumerate(_SCRAPE_FILES))[::-1],
    "catalog_files": list(enumerate(_CATALOG_FILES)),
    "rating_lines": _NUMBERED_LINES + _NUMBERED_LINES[:8],
}
