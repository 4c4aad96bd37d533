"""Edge-case rows for the input tables. All are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import zipfile
from datetime import UTC, datetime
from math import inf, nan

from stratafit.sources.tables import MEASUREMENTS
from tests.support import make_zip

NEW_YEARS_EVE = 1_262_303_999
MAX_EPOCH_SECONDS = 253_402_300_799
YEAR_END_TIMESTAMP = datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC)
HEADER = ",".join([*MEASUREMENTS, "class"])

RATING_LINES = [
    None,
    "",
    "  \r",
    "1::2::3::4\r",
    "1::2::3::4\r\r",
    "1::2::3::4\r ",
    "1::2::3::4\n",
    " 007 :: 2 :: 0.50 :: 999999999999999999 ",
    "1::2::3::1000000000000000000",
    "\t1::2::3::4",
    "+1::2::3::4",
    "1:::2::3::4",
    "1::٢::3::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::4e0::4",
    "1::2::0.49::4",
    "1::2::5.01::x",
    "1::2::" + "9" * 400 + "::4",
    "::::::",
    "1::2::3::4::",
]

MOVIE_LINES = [
    None,
    "",
    "2::T (2000)::G::H",
    "2::T (2000)::G::H",
    ' 02 ::"Quoted" (1984) (1956):: Drama \r',
    "3::Only",
    "x::No id (1999)::Drama",
    "4:::Colon (١٩٩٩)::",
]

_VALID_ARCHIVE_MEMBERS = {
    "export/ratings.dat": "\n".join(line or "" for line in RATING_LINES).encode(),
    "export/movies.dat": "\n".join(line or "" for line in MOVIE_LINES).encode()
    + b"\n5::Caf\xe9 (1960)::\xff\n",
}
_BAD_CHECKSUM_ARCHIVE = make_zip(
    {**_VALID_ARCHIVE_MEMBERS, "notes": b"intact"}, zipfile.ZIP_STORED
).replace(b"intact", b"broken")

_DUPLICATE_MEASUREMENTS = (52.0, 12.0, 45.0, 40.0, 120.0, 3.0)
_EDGE_CASE_MEASUREMENTS = [
    (nan, 12.0, 45.0, 40.0, 120.0, 3.0),
    (52.0, inf, 45.0, 40.0, 120.0, 500.0),
    (52.0, 12.0, 45.0, 40.0, 120.0, -inf),
    (52.0, 12.0, 45.0, 40.0, 120.0, nan),
    (52.0, 12.0, 45.0, 40.0, 120.0, 400.0),
    (40.0, 0.0, 45.0, 40.0, 120.0, 0.0),
    (40.0, -0.0, 45.0, 40.0, 120.0, -0.0),
    (None,) * 6,
]

EDGE_CASE_ROWS = {
    "ratings": [
        (-1, -5, -9, 3.25, NEW_YEARS_EVE),
        (2, -5, -9, 0.5, NEW_YEARS_EVE + 1),
        (3, 7, 1, nan, NEW_YEARS_EVE),
        (4, 7, 1, inf, NEW_YEARS_EVE),
        (5, 7, 1, 5.0, -1),
        (6, 7, 1, 5.0, -(2**63)),
        (7, 7, 1, 5.0, 2**63 - 1),
        (8, 2**62, 1, 4.1, MAX_EPOCH_SECONDS),
        (9, 2**62 + 1, 1, 4.0, MAX_EPOCH_SECONDS + 1),
        (10, 7, -8, 2.0, 0),
        (11, 7, 2, None, None),
        # Data skew: a third of all rows share one user, one movie and a few distinct timestamps.
        *(
            (100 + i, 7, -9, 1.0 + i % 9 / 2, NEW_YEARS_EVE + i // 1000 * 10**8)
            for i in range(2700)
        ),
    ],
    "movies": [
        (-9, "2001: A (1968) (2030)", "Drama||Drama|drama |"),
        (-8, "(0000)", None),
        (-7, None, "Unrated"),
    ],
    "rating_feed": [
        (1, -5, -9, 2.0, NEW_YEARS_EVE + 1, YEAR_END_TIMESTAMP),
        (2, -6, -7, nan, None, YEAR_END_TIMESTAMP),
        (6, 7, 1, nan, NEW_YEARS_EVE, YEAR_END_TIMESTAMP),
        (7, 7, 2, None, None, YEAR_END_TIMESTAMP),
        (3, 7, -8, 4.0, 0, datetime(1960, 1, 1, tzinfo=UTC)),
        (4, 2**62 + 1, 1, 4.0, MAX_EPOCH_SECONDS, YEAR_END_TIMESTAMP),
        *[(5, 7, 1, 3.0, NEW_YEARS_EVE, YEAR_END_TIMESTAMP)] * 300,
    ],
    "rating_archives": [
        (101, "sound.zip", make_zip(_VALID_ARCHIVE_MEMBERS)),
        (102, "sound.zip", make_zip(_VALID_ARCHIVE_MEMBERS, zipfile.ZIP_BZIP2)),
        (103, "checksum.zip", _BAD_CHECKSUM_ARCHIVE),
        (
            104,
            "hollow.zip",
            make_zip({"export/ratings.dat": b"", "export/movies.dat": b"\n"}),
        ),
        (105, "empty.zip", make_zip({})),
        (106, "nothing.zip", b""),
        (107, "cut.zip", make_zip(_VALID_ARCHIVE_MEMBERS)[:-5]),
        (
            108,
            "elsewhere.zip",
            make_zip(
                {"Export/ratings.dat": b"1::2::3::4", "export/movies.dat": b"2::New::"}
            ),
        ),
    ],
    "rating_lines": [(-i, "odd.dat", line) for i, line in enumerate(RATING_LINES)]
    + [(-99, "Odd.dat", None)],
    "movie_lines": [(-i, "odd.dat", line) for i, line in enumerate(MOVIE_LINES)],
    "patients": [
        *((-i, *values, "Normal") for i, values in enumerate(_EDGE_CASE_MEASUREMENTS)),
        (20, *_DUPLICATE_MEASUREMENTS, "\U0001f9b4"),
        (21, *_DUPLICATE_MEASUREMENTS, "Ｈernia"),
        # Data skew: a third of all rows have the same measurements.
        *(
            (100 + i, *_DUPLICATE_MEASUREMENTS, "Hernia" if i % 3 else "Normal")
            for i in range(125)
        ),
    ],
    "patient_files": [
        (101, "only-mark.csv", "\ufeff\r\n\n"),
        (102, "only-header.csv", f"\n\r\n{HEADER}"),
        (
            103,
            "numbers.csv",
            f"{HEADER}\n+1.,.5, -2E+3 ,1e999,NaN,4f, NA\n0x1,1_0,٣,\t1,--1,.,NA\n",
        ),
        (
            104,
            "quotes.csv",
            '\ufeff"class","a ""b""",pelvic_tilt,pelvic_tilt\r\n"x,\r\n\r\n""y""",""," 7 ",8\r\n',
        ),
        (
            105,
            "shapes.csv",
            f'{HEADER}\n \n""\n1,2\n,,,,,,\n1,2,3,4,5,6,Hernia,8\n{HEADER}\n',
        ),
        (106, "one-column.csv", 'class\n""\nNormal\n'),
    ],
    "patient_intake": [
        *((i, *values, None) for i, values in enumerate(_EDGE_CASE_MEASUREMENTS)),
        *[(20, *_DUPLICATE_MEASUREMENTS, YEAR_END_TIMESTAMP)] * 30,
    ],
    "patient_readings": [
        (1, 100, -1, "Normal", YEAR_END_TIMESTAMP),
        (2, 100, -2, "Hernia", datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)),
        *[(3, 101, -2, "Hernia", None)] * 20,
        *(
            (10 + i, 101, -3, "Normal" if i % 4 else "Hernia", YEAR_END_TIMESTAMP)
            for i in range(220)
        ),
    ],
}
