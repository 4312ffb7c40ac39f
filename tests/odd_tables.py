"""Copy the protein contact tables, injecting edge cases and malformed data. All added values and lines are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INF, NAN

EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -0.0, -2.5, 7.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's",
    "back\\slash",
    "${env:HOME}",
    '"quoted"',
    "\U0001f9ec",
    "Ａ",
    "é",
    "é",
    "1",
]
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "7.",
        ".5",
        "1e3",
        "1E-2",
        "2147483647",
        "2147483648",
        "-2147483648",
    ],
    *["9223372036854775807", "9223372036854775808", "0000000000000000000000012"],
]
NON_NUMERIC_FIELDS = [
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1e",
    ".",
    "+",
    "1_0",
    "\t7",
    "7\r",
    "٣",
    '"7"',
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)

    def rewrite_table(name: str, corrupt_row) -> None:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for index, row in enumerate(list(rows)):
            rows += corrupt_row(index, row) or []
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{name}.parquet",
            row_group_size=97,
        )

    def corrupt_random_field(row: dict, value_type: type, values: list) -> None:
        names = [name for name, value in row.items() if isinstance(value, value_type)]
        if names:
            row[rng.choice(names)] = rng.choice(values)

    def corrupt_residue_pair(index: int, row: dict) -> None:
        corrupt_random_field(row, float, EDGE_CASE_NUMBERS)
        corrupt_random_field(row, str, EDGE_CASE_TEXTS)
        row.update(ss_j_5=None, chain_freq_20=None)
        if index % 3 == 0:
            row.update(pair_id=1, protein_id=None, fold_family="crowded")
        if index % 11 == 0:
            row.update(computed_at=None, ss_j_5="late", chain_freq_20=0.5)

    def corrupt_scaled_pair(index: int, row: dict) -> None:
        if index % 2:
            corrupt_random_field(row, float, EDGE_CASE_NUMBERS)
        if "protein_id" in row and index % 7 == 0:
            row.update(
                {
                    "protein_id": rng.choice([None, 5, -5]),
                    "class": rng.choice([None, -1, 1, 2]),
                }
            )

    def corrupt_weighted_pair(index: int, row: dict) -> None:
        for cell in row.values():
            if isinstance(cell, dict) and rng.random() < 0.3:
                corrupt_random_field(cell, float, [*EDGE_CASE_NUMBERS, 0.0, 0.5, 1.0])
        row["profile_j_01"] = None

    def corrupt_delimited_field(
        row: dict, separator: str, position: int, values: list
    ) -> None:
        fields = row["line"].split(separator)
        if position < len(fields):
            fields[position] = rng.choice(values)
            row["line"] = separator.join(fields)

    def corrupt_pair_line(index: int, row: dict) -> list[dict]:
        # Duplicate lines differ once corrupted, so assign each line a unique ID.
        row["line_id"] = index
        cycle, value_index = divmod(index, len(EDGE_CASE_FIELDS + NON_NUMERIC_FIELDS))
        corrupt_delimited_field(
            row,
            ",",
            [20 + value_index, 2, 90, 7][cycle % 4],
            [(EDGE_CASE_FIELDS + NON_NUMERIC_FIELDS)[value_index]],
        )
        corrupt_delimited_field(row, ",", 8, EDGE_CASE_TEXTS[1:])
        return [dict(row) for _ in range(60 if index == 5 else index % 20 == 0)]

    def corrupt_mixed_line(index: int, row: dict) -> None:
        if row["line_no"] and index % 3 == 0:
            corrupt_delimited_field(
                row,
                "|",
                *rng.choice(
                    [
                        (1, EDGE_CASE_TEXTS[1:]),
                        (2, NON_NUMERIC_FIELDS),
                        (10, ["", "x", "-1", " 1 "]),
                    ]
                ),
            )

    def corrupt_point(index: int, row: dict) -> None:
        if index % 3 == 0:
            row.update(
                features=[rng.choice([0.0, -0.0])] * 8,
                label=rng.choice([0.0, 1.0, 2.0]),
            )
        elif index % 10 == 1:
            row["features"] = rng.choice(
                [
                    None,
                    [],
                    [0.5] * 7,
                    *([0.5] * 7 + [value] for value in EDGE_CASE_NUMBERS),
                ]
            )
        elif index % 10 == 2:
            row["label"] = rng.choice(EDGE_CASE_NUMBERS)

    rewrite_table("residue_pairs", corrupt_residue_pair)
    rewrite_table("scaled_pairs", corrupt_scaled_pair)
    rewrite_table("wide_pairs", corrupt_scaled_pair)
    rewrite_table("weighted_pairs", corrupt_weighted_pair)
    rewrite_table("pair_lines", corrupt_pair_line)
    rewrite_table("mixed_lines", corrupt_mixed_line)
    rewrite_table(
        "name_files",
        lambda index, _: (
            [{"file_name": "empty.txt", "content": ""}] if index == 0 else []
        ),
    )
    rewrite_table("labeled_points", corrupt_point)
    rewrite_table("probe_points", corrupt_point)
