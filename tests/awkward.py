"""A small dataset of edge cases. All names, records and corrupted bytes are synthetic."""

from itertools import combinations

from mentionmesh.plans.storage import DEFAULT_PERSON
from tests.support import at, make_record, make_zip

# By code point the emoji sorts last; by UTF-16 code unit it would sort before the halfwidth letter.
NAMES = [
    "",
    " ",
    "Ann",
    "Ann ",
    DEFAULT_PERSON,
    "Bob",
    "Cy",
    "Dee",
    "O'Neil",
    "ann",
    "é",
    "é",
    "ｱ",
    "😀",
]
CHAIN = [f"link {i}" for i in range(6)]

MENTIONS = [
    "Bob,1000;Ann,0;Cy,1001;Ann,500;Dee,2500",
    "Ann,0;Bob,1001",
    "Bob,7;Ann,7;Bob,7",
    ";Ann,0,x;;Bob,+5,;",
    ",0; ,1;😀,2;ｱ,3;Newcomer,-997",
    "Ann,2147483647;Bob,2147483000;Cy,-2147483648;Dee,-2147483000",
    "Ann,00000000000000000001;Loner,5000",
    "Ann,2147483648;Bob,0",
    "Ann, 5;Bob,0",
    "Ann,5\n;Bob,0",
    "Ann,٥;Bob,0",
    "Ann,5.0",
    "Smith, Jr,5",
    "Ann",
    ",",
    ";",
    "",
]

FIELDS = {
    0: ["", "", "r2"],
    1: [
        "20240230000000",
        "20240229235959",
        "20240301240000",
        "20240301000060",
        "2024030100000",
        "00000101000000",
    ]
    + [
        "20240322000000",
        "20240321235959",
        "15821010000000",
        "20240328230001",
        "20240329000000\n",
        "",
    ],
    2: ["", "1.0", "-3", "9999999999"],
    3: ["", "other.example"],
    5: [
        "KILL#9223372036854775807#x;KILL#9223372036854775807#x",
        "A#5##0######",
        "A#5##",
        "A#5#x#1#France",
        "A#x#y",
    ]
    + ["A#-5#x#1#France#FR#FR#46##FR#more", "###", "A#5#x#1#France#FR#FR#46#2#"],
    7: [";", "A;;B;", ";A;A", "A;B;C;D"],
    9: ["1#X#FR#FR###FR", "1#X#FR#FR#46#2#", "1#X#FR#FR#46#2##more", "1#X###NaN#2#F"]
    + ["x#X#FR#FR#1#2#F", "1####.5#5.#F"],
    14: ["Ann,1000;Corp,-1000;Corp,1001;Far,3000", "Corp", "Corp,2147483647"],
    16: [
        "1#2#3#4#5",
        "-1e1#2#3#4#5#6#7#junk;1#1#1#1#1##",
        "1#2#3#4#5##7",
        "1,2,3,4,5",
        "1f#2#3#4#5",
        "-0#2#3#4#1e99",
    ],
    22: ["12|3|Ann;plain;ends|;;"],
    26: ["😀  "],
}

RECORDS = [
    *(
        make_record(mentions, {0: f"m{i}", 7: f"T{i % 3}"})
        for i, mentions in enumerate(MENTIONS)
    ),
    *(
        make_record("Ann,0;Bob,9;Ann,20", {field_index: value})
        for field_index, values in FIELDS.items()
        for value in values
    ),
    *(make_record("Cy,0;Dee,1", width=width) for width in (12, 13, 22, 23, 30, 30)),
    make_record("Cy", width=13),
    "",
    None,
]

_STORY = [f"word{i}" for i in range(300)]
TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "a",
    "a",
    " a",
    "a b",
    "a\t\nb ",
    " a b",
    "a b c d",
    "😀",
    "a b",
    "a\x0bb\x1cc",
]
TEXTS += [
    " ".join(_STORY[:start] + ["edit"] + _STORY[start:])
    for start in (0, 0, 10, 100, 200, 300)
]
TEXTS += ["x y " * 50, "x y " * 50 + "entirely different tail words"]

_CLIQUES = [NAMES[:7], NAMES[6:10], NAMES[9:12], NAMES[11:] + ["Ghost"]]
_EDGES = {
    tuple(sorted(pair)) for clique in _CLIQUES for pair in combinations(clique, 2)
}

TABLES = {
    "news_lines": [(2**33 - i, value) for i, value in enumerate(RECORDS)],
    "news_packets": [
        (i, at(i * 7 % 11 * 0.6 + 3600 * (i % 2)), value)
        for i, value in enumerate(
            [text.encode() if text is not None else None for text in RECORDS]
            + [
                make_record("B?,0;Ann,1").encode().replace(b"?", invalid_bytes)
                for invalid_bytes in (b"\xff", b"\xe2\x82", b"\xed\xa0\x80")
            ]
            + [
                make_record("B�,0;Ann,1").encode(),
                f"{make_record('Ann,0;Cy,1')}\r\n{make_record('Bob,0;Cy,1')}".encode(),
            ]
        )
    ],
    "news_archives": [
        (
            "a/one.zip",
            at(0),
            make_zip({"dir/": "", "one.txt": "\r\n".join(RECORDS[:7]), "empty": ""}),
        ),
        (
            "b/two.zip",
            at(0),
            make_zip(
                {"two.txt": f"{RECORDS[0]}\r\r{RECORDS[12]}\n".encode() + b"\xff\n"}
            ),
        ),
        ("cut.zip", at(0), make_zip({"one.txt": RECORDS[0]})[:-9]),
        ("nothing.zip", at(0), b""),
        ("upper.ZIP", at(0), make_zip({"one.txt": RECORDS[0]})),
    ],
    "article_texts": [(2**33 - 3 * i, at(i % 4), text) for i, text in enumerate(TEXTS)],
    "entities": [
        (
            name,
            [None, "Ann", "Ann", ""][i % 4],
            [None, "later"][i % 3 > 0],
            [True, False, None][i % 3],
        )
        for i, name in enumerate(NAMES + ["Hermit"])
    ]
    + [(name, None, None, False) for name in CHAIN],
    "relations": [
        (src, dst, [2, 3, 2, 2**40, 2, 2, 1][i % 7])
        for i, (src, dst) in enumerate(sorted(_EDGES))
    ]
    + [(src, dst, 2) for src, dst in zip(["Dee", *CHAIN], CHAIN) if dst != CHAIN[4]],
    "entity_writes": [
        (1, at(5), "bulk", "Ann", "first", "ignored", True),
        (2, at(5), "label", "Ann", None, None, None),
        (2, at(5), "label", "Ann", None, None, None),
        (3, at(1), "stream", "Ann", "ignored", "early", False),
        (4, at(1), "stream", "Newcomer", "ignored", None, False),
        (5, at(1), "Bulk", "Stranger", "x", "x", True),
        (6, at(1), "bulk", None, "x", "x", True),
        (7, at(1), "stream", "Bob", "ignored", "Bob", False),
    ],
    "relation_writes": [
        (2, "Dee", "Ann", 1),
        (2, "Ann", "Dee", 2**31 - 1),
        (2, "Ann", "Dee", 2**31 - 1),
        (0, "Dee", "Bob", 1),
        (-1, "Newcomer", "Ann", 0),
        (-1, "Newcomer", "Bob", -2),
        (3, "Ann", "Bob", 1),
        (3, "Self", "Self", 1),
        (3, None, "Ann", 1),
        (3, "Hermit", "Ann", None),
        (4, CHAIN[5], "Early", 1),
    ],
    "community_members": [
        (name, [2**40, 2**40, 2, None, 3, 4][i % 6]) for i, name in enumerate(NAMES)
    ]
    + [("Stranger", 5), ("Hermit", 6)],
    "community_labels": [(2**40, "Ann"), (2, None), (4, "Ann"), (5, "unused")],
    "watchlist": [
        ("Ann",),
        ("Ann",),
        ("",),
        (None,),
        ("Hermit",),
        ("Ghost",),
        ("ANN",),
        (CHAIN[3],),
    ],
}
