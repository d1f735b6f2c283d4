"""Generate a small directory of Parquet tables covering the edge cases the jobs must handle.

All rows are synthetic, and the malformed ones are intentional. IDs include very large positive and negative values,
timestamps span the Unix epoch, magnitudes reach the limits of the double range, and the data is skewed towards one
device and one vector.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(1969, 12, 31, 23, 57)
NUMBERS = pa.list_(pa.float64())
TIME = pa.timestamp("us")

FILE_NAMES = [
    "a.txt",
    "A.txt",
    "b [1] (copy).txt",
    "50% + 1=x.txt",
    "_hidden",
    ".dot",
    "dir/inner:ü",
    "",
    "*?{x}",
]

GOOD_LINE = " ".join(["1"] * 15)
EDGE_CASE_LINES = [
    "",
    " \t ",
    f"{GOOD_LINE}  1",
    f"{GOOD_LINE}\t1",
    f"{GOOD_LINE}\n1",
    f"{GOOD_LINE} 1\r\n",
    f"\x00\x1f{GOOD_LINE} +.5e+0 ",
    f"\ufeff{GOOD_LINE} 1",
    f"{GOOD_LINE} 1\u2028",
    f"{GOOD_LINE} 1\u00a0",
    *(
        f"{GOOD_LINE} {token}"
        for token in "NaN -NaN +Infinity nan inf 1e999 1e-999 1. . 1e 0x1 1d 1_0 --1 ١ 😀".split()
    ),
    GOOD_LINE,
    " ".join(["0"] * 16),
    " ".join(["1.5"] * 20_000),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = np.random.default_rng(seed)

    def write(table_name: str, rows: list[tuple], **column_types: pa.DataType) -> None:
        shuffled = [rows[index] for index in rng.permutation(len(rows))]
        arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*shuffled), column_types.values())
        ]
        table = pa.table(arrays, list(column_types))
        table_dir = output_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part, offset in enumerate(
            range(0, len(rows), rows_per_file := math.ceil(len(rows) / 3))
        ):
            pq.write_table(
                table.slice(offset, rows_per_file), table_dir / f"part-{part}.parquet"
            )

    point_basis = rng.normal(size=(5, 25))
    line_basis = rng.normal(size=(3, 16))
    points = _generate_points(rng, point_basis)
    long, string = pa.int64(), pa.string()
    write(
        "points",
        points,
        point_id=long,
        batch_no=long,
        feed=string,
        source_id=long,
        measured_at=TIME,
        features=NUMBERS,
    )
    labels = [
        (points[index][0], [True, False, False, None][rng.integers(4)], START)
        for index in rng.integers(len(points), size=500)
    ]
    write(
        "point_labels",
        [*labels, (12345, True, START)],
        point_id=long,
        is_anomaly=pa.bool_(),
        reviewed_at=TIME,
    )
    for feed, counts_by_minute in ("train", {0: 40, 2: 1, 6: 12}), (
        "monitor",
        {0: 25, 1: 1, 3: 40, 4: 0, 6: 20, 14: 9},
    ):
        lines = _lines(rng, line_basis, counts_by_minute)
        write(
            f"{feed}_lines",
            lines,
            line_id=long,
            file_name=string,
            line_no=pa.int32(),
            arrived_at=TIME,
            line_text=string,
        )
    sketches = [
        *_generate_sketch(rng, "points", point_basis),
        *_generate_sketch(rng, "lines", line_basis),
        ("Points", 1, 1.0, [1.0] * 25),
    ]
    write(
        "saved_sketches",
        sketches,
        sketch_name=string,
        component=pa.int32(),
        weight=pa.float64(),
        direction=NUMBERS,
    )
    write(
        "sparse_points",
        _generate_counters(rng),
        row_id=long,
        batch_no=long,
        feed=string,
        width=pa.int32(),
        indices=pa.list_(pa.int32()),
        entries=NUMBERS,
    )
    write(
        "matrix_cells",
        _cells(rng),
        row_id=long,
        col_no=pa.int32(),
        cell_value=pa.float64(),
        written_at=TIME,
    )
    factors = [
        (i, j, _maybe_edge_case(rng, rng.normal(), [math.nan, math.inf]))
        for i in range(-1, 27, 2)
        for j in range(-1, 8)
    ]
    write(
        "factor_cells",
        factors,
        feature_no=pa.int32(),
        output_no=pa.int32(),
        factor=pa.float64(),
    )
    write(
        "launches",
        list(enumerate(_generate_launches())),
        run_id=long,
        args=pa.list_(string),
    )
    embeddings = [
        *(rng.normal(size=64).tolist() for _ in range(60)),
        *_generate_invalid_vectors(64),
        [0.0] * 64,
    ]
    write(
        "embeddings",
        list(enumerate(embeddings)),
        vec_id=long,
        embedding=pa.list_(pa.float32()),
    )
    write("events", _generate_events(rng), user_id=long, ts=TIME, event_type=string)
    measure_types = dict.fromkeys(
        ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], pa.float64()
    )
    write(
        "lineitem",
        _generate_order_lines(rng) * 2,
        l_orderkey=long,
        l_linenumber=pa.int32(),
        **measure_types,
    )


def _maybe_edge_case(rng: np.random.Generator, default, edge_cases: list):
    return edge_cases[rng.integers(len(edge_cases))] if rng.random() < 0.1 else default


def _generate_ids(rng: np.random.Generator, count: int) -> list[int]:
    """Generate unique IDs at both ends of the int64 range, where adjacent values collide when cast to double."""
    return [
        (2**63 - 1 - n if n % 2 else -(2**63) + n)
        for n in rng.permutation(count).tolist()
    ]


def _generate_reading(rng: np.random.Generator, basis: np.ndarray) -> np.ndarray:
    noise_scale = 5.0 if rng.random() < 0.12 else 0.1
    coefficients = rng.normal(size=len(basis)) * np.arange(2, len(basis) + 2)
    return coefficients @ basis + noise_scale * rng.normal(size=basis.shape[1])


def _generate_invalid_vectors(dimension: int) -> list:
    padding = [1.0] * (dimension - 1)
    invalid_entry_vectors = (
        [invalid_value, *padding]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    )
    return [
        None,
        [],
        padding,
        [None] * dimension,
        [None] * 3000,
        [math.nan, None, *padding[1:]],
        *invalid_entry_vectors,
    ]


def _generate_points(rng: np.random.Generator, basis: np.ndarray) -> list[tuple]:
    batch_sizes = {
        (-3, "train"): 90,
        (-1, "monitor"): 60,
        (0, "train"): 1,
        (2, "monitor"): 1,
        (5, "train"): 50,
    }
    batch_sizes |= {
        (5, "monitor"): 120,
        (5, "Monitor"): 5,
        (9, "train "): 3,
        (2**40, "monitor"): 70,
    }
    rows = [
        (
            batch_no,
            feed,
            (
                _generate_reading(rng, basis)
                * _maybe_edge_case(rng, 1.0, [1e-200, -1e200, 1e-5, 1e9])
            ).tolist(),
        )
        for (batch_no, feed), size in batch_sizes.items()
        for _ in range(size)
    ]
    rows += [(5, "monitor", rng.normal(size=25).round(2).tolist())] * 200
    rows += [
        (
            7,
            "monitor",
            [2e23, 5e-324, -0.0, 1e7, 0.001, 2.0**-44, 9999999.5, *rng.normal(size=18)],
        )
    ] * 2
    for batch_no, feed in (-3, "train"), (5, "monitor"):
        rows += [
            (batch_no, feed, vector)
            for vector in (*_generate_invalid_vectors(25), [0.0] * 25, [-0.0] * 25)
        ]
    rows += [(4, "monitor", None), (2**41, "monitor", [1.0])]
    return [
        (
            point_id,
            batch_no,
            feed,
            _maybe_edge_case(
                rng,
                int(rng.choice([-1, -1, -1, 2, 3, 4, 5])),
                [None, 6, 7, 8, 9, batch_no + 100],
            ),
            _maybe_edge_case(
                rng,
                START
                + timedelta(
                    minutes=30 * int(rng.integers(-40, 40)),
                    microseconds=int(rng.integers(2)),
                ),
                [None],
            ),
            vector,
        )
        for point_id, (batch_no, feed, vector) in zip(
            _generate_ids(rng, len(rows)), rows
        )
    ]


def _lines(
    rng: np.random.Generator, basis: np.ndarray, counts_by_minute: dict[int, int]
) -> list[tuple]:
    def choose_file_name(minute: int, text: str) -> str:
        if text.startswith("\ufeff"):
            return "marked.txt"
        return (
            FILE_NAMES[rng.integers(len(FILE_NAMES))]
            if minute
            else f"{len(text) % 3}.txt"
        )

    lines = [(minute, "only a header") for minute in counts_by_minute] + [
        (6, text) for text in EDGE_CASE_LINES
    ]
    for minute, count in counts_by_minute.items():
        readings = (
            _generate_reading(rng, basis) * _maybe_edge_case(rng, 1.0, [1e-200, 1e200])
            for _ in range(count)
        )
        lines += [
            (minute, " ".join(map(repr, reading.tolist()))) for reading in readings
        ]
    lines += lines[-3:] * 6
    return [
        (
            line_id,
            choose_file_name(minute, text),
            int(rng.integers(1, 6)),
            START
            + timedelta(
                minutes=minute,
                microseconds=int(rng.choice([0, 30_000_000, 59_999_999])),
            ),
            text,
        )
        for line_id, (minute, text) in zip(_generate_ids(rng, len(lines)), lines)
    ]


def _generate_sketch(
    rng: np.random.Generator, sketch_name: str, basis: np.ndarray
) -> list[tuple]:
    """Generate sketch rows with non-orthogonal, unnormalized directions, plus invalid rows."""
    dimension = basis.shape[1]
    rows = [
        (weight, direction.tolist())
        for weight, direction in zip([2.0, 1.0, 0.0, 0.5, 0.25], basis)
    ]
    rows += [
        (1.0, basis[0].tolist()),
        (-1.0, rng.normal(size=dimension).tolist()),
        (math.nan, [0.0] * dimension),
    ]
    rows += [(1.0, direction) for direction in _generate_invalid_vectors(dimension)[1:]]
    return [
        (sketch_name, component, *row) for component, row in enumerate(rows, start=1)
    ]


def _generate_counters(rng: np.random.Generator) -> list[tuple]:
    sparsity_patterns = [
        np.sort(rng.choice(16384, 12, replace=False)) for _ in range(11)
    ]
    rows = []
    batch_sizes = {
        (0, "train"): 50,
        (1, "monitor"): 20,
        (2, "train"): 1,
        (3, "train"): 15,
        (3, "monitor"): 9,
    }
    for (batch_no, feed), size in batch_sizes.items():
        for _ in range(size):
            entries = (1 + 0.1 * rng.normal(size=12)) * _maybe_edge_case(
                rng, 1.0, [1e-200, -1e200, 0.0]
            )
            rows.append(
                (
                    batch_no,
                    feed,
                    16384,
                    sparsity_patterns[min(rng.integers(11, size=2))].tolist(),
                    entries.tolist(),
                )
            )
    edge_cases = [
        (16384, [], []),
        (16384, [0, 16383], [0.0, -2.0]),
        (None, [1], [1.0]),
        (16383, [1], [1.0]),
        (16384, None, []),
    ]
    edge_cases += [
        (16384, indices, [1.0, 1.0])
        for indices in ([1], [2, 1], [1, 1], [-1, 1], [1, 16384], [None, 1])
    ]
    edge_cases += [
        (16384, [1], entries) for entries in (None, [None], [math.nan], [-math.inf])
    ]
    rows += [
        (batch_no, feed, *row)
        for row in edge_cases
        for batch_no, feed in ((0, "train"), (1, "monitor"))
    ]
    return [(row_id, *row) for row_id, row in zip(_generate_ids(rng, len(rows)), rows)]


def _cells(rng: np.random.Generator) -> list[tuple]:
    return [
        (
            int(rng.integers(-3, 25)),
            int(rng.integers(-1, 14)),
            _maybe_edge_case(
                rng, float(rng.integers(-3, 4)), [None, math.nan, math.inf, -math.inf]
            ),
            START + timedelta(hours=int(rng.integers(3))),
        )
        for _ in range(600)
    ] + [(99, 12, 1.0, START), (99, 0, None, START)]


def _generate_launches() -> list[list[str | None]]:
    def build_args(
        seconds="60", value="0.333", method="T", rule="D", sink="S"
    ) -> list[str | None]:
        return [
            "/train",
            "/monitor",
            "/../normal",
            "/../normal",
            seconds,
            value,
            method,
            rule,
            "none://host.invalid",
            sink,
        ]

    valid_args = [
        build_args("00090", "+.5", "P", "Dist"),
        build_args(str(2**63 - 1), "2.", rule="G", sink="P"),
        build_args("420", "1", "P", "R"),
    ]
    invalid_args = [
        build_args(seconds=seconds)
        for seconds in (str(2**63), "+60", "60\n", "٦٠", "", "000", None)
    ]
    invalid_args += [
        build_args(value=value)
        for value in ("1e999", "Infinity", "0.3 ", "-1e-3", "1_0")
    ]
    return [
        *valid_args,
        *invalid_args,
        build_args(value="1.01", method="P"),
        build_args(value="7", method="p"),
        build_args(rule="dist"),
        build_args(sink="S "),
    ]


def _generate_events(rng: np.random.Generator) -> list[tuple]:
    event_types = [
        "click",
        "click",
        "click",
        "view",
        "view",
        "error",
        "purchase",
        "signup",
    ]
    return [
        (
            _maybe_edge_case(rng, int(rng.integers(-2, 8)), [None]),
            _maybe_edge_case(
                rng, START + timedelta(hours=int(rng.integers(-300, 300))), [None]
            ),
            _maybe_edge_case(
                rng,
                event_types[rng.integers(len(event_types))],
                [None, "Click", "scroll"],
            ),
        )
        for _ in range(900)
    ]


def _generate_order_lines(rng: np.random.Generator) -> list[tuple]:
    return [
        (
            int(rng.integers(50)),
            _maybe_edge_case(rng, int(rng.integers(8)), [None]),
            *(
                _maybe_edge_case(
                    rng, scale * rng.random() ** 4, [None, math.nan, math.inf]
                )
                for scale in (50, 105000, 0.1, 0.08)
            ),
        )
        for _ in range(300)
    ]
