"""Small tables sampled from a few edge-case values, so that every kind of collision occurs.

All data is synthetic, including the malformed JSON documents.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

STACKS = [
    *("app", "App", "app-1", "app-10", "app_1", "app%", "a*", "app-save", "app-save-x"),
    *("", " app", "äpp", "\uff5e", "\U0001f4e6", "lone", "other"),
]
REGIONS = ["us-east-1"] * 4 + ["us-west-2"] * 4 + ["eu-west-1"]
SUFFIXES = [f"202403{day:02}" for day in (1, 4, 5, 8, 9, 9, 10, 11)] + [
    *("20240229", "20240230", "19991231", "2024031", "202403100", "20240309\n", ""),
    *("save-20240305", "\u0662\u0660\u0662\u0664\u0660\u0663\u0661\u0660"),
]
STATES = ["available", "completed"] * 6 + [
    *("creating", "pending", "failed", "error", "deleting", "AVAILABLE", None),
]
GROUPS = ["shared-services", "night-batch", "Night-Batch", "", None]
ACCOUNTS = ["000000000001", "000000000002", "000000000003"]
IMAGES = [f"ami-{i}" for i in range(24)]
WORDS = [
    "the",
    "of",
    "The",
    "of.",
    "was",
    "with",
    "de",
    "pour",
    "é",
    "e\u0301",
    "x",
    "y",
    "z",
]
TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        "\\N",
        " padded ",
        "a,b",
        'say "hi"',
        "it's",
        "back\\slash\\",
        "a|b",
    ),
    *(
        "line\nfeed",
        "carriage\rreturn",
        "both\r\n",
        "tab\t",
        "größe 表 \U0001f4e6",
        '"',
        "#hash",
    ),
    "\U0001f4e6" * 990 + " " * 1100 + "end",
]


class _RandomDataGenerator(random.Random):
    def moment(self, days=12):
        """Return a random timestamp, biased toward midnight, the DST gap and ties."""
        day = datetime(2024, 3, 10) - timedelta(self.randrange(days))
        minutes = self.choice([0, 0, 30, 119, 125, 150, 181, 1439])
        return day + timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 1, 999_999])
        )

    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def daily_name(self):
        return f"{self.choice([*STACKS[:-2], 'retired'])}-save-{self.choice(SUFFIXES)}"

    def tags(self, keys, value_factory):
        def make_tag():
            key = self.maybe(self.choice(keys), 0.95)
            return {"tag_key": key, "tag_value": self.maybe(value_factory())}

        return self.maybe(
            [self.maybe(make_tag(), 0.97) for _ in range(self.randrange(6))], 0.93
        )

    def with_repeats(self, records):
        records = records + self.sample(records, len(records) // 4)
        self.shuffle(records)
        return records


def _stacks(draw):
    retentions = [
        "0",
        "1",
        "3",
        "3",
        " 7 ",
        "007",
        "9999",
        "7d",
        "-1",
        "",
        "\t7",
        "7\n",
        "10000",
    ]
    return [
        {
            "instance_nm": name,
            "source_region": draw.choice([*REGIONS, "US-WEST-2", " us-west-2", None]),
            "retention_days": draw.maybe(
                draw.choice(retentions[:5] + retentions), 0.95
            ),
            "instance_group": draw.choice(GROUPS),
            "env_level": draw.maybe("prod"),
            "app_owner": draw.maybe("team"),
            "db_key": draw.maybe("key-db"),
            "volume_key": draw.maybe("key-volume"),
            "topic": draw.maybe("topic"),
        }
        for name in STACKS
    ]


def _snapshots(draw):
    tag_keys = [
        "Name",
        "Name",
        "name",
        "INSTANCE_GROUP",
        "ENV_LEVEL",
        "APP_OWNER",
        "Origin",
    ]

    def make_tag_value():
        return draw.choice(
            [draw.daily_name(), draw.daily_name(), "prod", draw.choice(GROUPS)]
        )

    records = [
        {
            "snapshot_id": f"snap-{draw.randrange(700)}",
            "kind": draw.choice(["db"] * 8 + ["volume"] * 8 + ["DB"]),
            "region": draw.choice(REGIONS),
            "account_id": draw.choice(ACCOUNTS),
            "seen_at": draw.moment(2),
            "state": draw.choice(STATES),
            "created_at": draw.maybe(draw.moment()),
            "size_gib": draw.maybe(draw.choice([0, 8, 500, 2**31 - 1])),
            "instance_nm": draw.maybe(draw.choice([*STACKS, "retired"])),
            "db_snapshot_name": draw.maybe(draw.daily_name()),
            "snapshot_type": draw.choice(
                ["manual"] * 5 + ["automated", "Manual", None]
            ),
            "volume_id": draw.maybe(f"vol-{draw.randrange(130)}", 0.5),
            "source_snapshot_id": draw.maybe(f"snap-{draw.randrange(720)}", 0.6),
            "encryption_key": draw.choice(["key-db", "key-volume", None]),
            "tags": draw.tags(tag_keys, make_tag_value),
        }
        for _ in range(1600)
    ]
    cycles = [
        ("loop-a", "loop-b"),
        ("loop-b", "loop-a"),
        ("tail", "loop-a"),
        ("self", "self"),
    ]
    records += [
        {**records[0], "snapshot_id": a, "source_snapshot_id": b} for a, b in cycles
    ]
    return draw.with_repeats(records)


def _disk_volumes(draw):
    tag_keys = ["SNAP_AUTOMATE", "AMI_AUTOMATE", "snap_automate", "Name"]
    records = [
        {
            "volume_id": f"vol-{i}",
            "region": draw.choice(REGIONS),
            "state": draw.choice(
                ["available", "AvailaBLE", "available ", "in-use", None]
            ),
            "size_gib": draw.maybe(50),
            "source_snapshot_id": draw.maybe(f"snap-{draw.randrange(720)}"),
            "tags": draw.tags(
                tag_keys, lambda: draw.choice([*STACKS, "retired", *TEXTS[:12]])
            ),
        }
        for i in range(120)
    ]
    return draw.with_repeats(records)


def _run_log(draw):
    records = [
        {
            "run_id": run_id,
            "seq": seq,
            "instance_nm": draw.choice([stack] * 9 + ["retired"]),
            "logged_at": draw.moment(4),
            "log_level": draw.choice(
                ["INFO"] * 5 + ["WARNING", "ERROR", "error", "DEBUG", None]
            ),
            "message": draw.choice(TEXTS[:-1]),
        }
        for run_id, stack in enumerate(draw.choices(["app"] * 12 + STACKS, k=120))
        for seq in draw.choice(
            [[1, 2, 3], [0, 1, 3], [2], [1, 5000, 9000, 2**40], range(-2, 12)]
        )
    ]
    return draw.with_repeats(records)


def _scaling_groups(draw):
    def make_tags():
        name_tags = draw.tags(
            ["Name"] * 4 + ["INSTANCE_GROUP"], lambda: draw.choice(STACKS)
        )
        group_tags = draw.tags(
            ["INSTANCE_GROUP"] * 4 + ["Name"], lambda: draw.choice(GROUPS)
        )
        return name_tags and name_tags + (group_tags or [])

    records = [
        {
            "group_name": f"asg-{i}",
            "region": region,
            "desired_capacity": draw.randrange(4),
            "launch_config": draw.choice(["old", "app-lc-base", "App-lc-base", None]),
            "tags": make_tags(),
        }
        for i in range(12)
        for region in sorted(set(REGIONS))
    ]
    return draw.with_repeats(records)


def _db_instances(draw):
    statuses = [
        "available",
        "available",
        "stopped",
        "stopped",
        "Available",
        "starting",
        None,
    ]
    records = [
        {"db_instance_id": name, "region": region, "status": draw.choice(statuses)}
        for name in [*STACKS, "asg-1"]
        for region in draw.sample(sorted(set(REGIONS)), 2)
    ]
    return draw.with_repeats(records)


def _power_requests(draw):
    def make_instance_list():
        candidates = draw.choice([STACKS[:3], STACKS[:3], STACKS[3:9], STACKS[9:14]])
        return ",".join(draw.choices([*candidates, "", "unknown"], k=draw.randrange(4)))

    records = [
        {
            "request_id": request_id,
            "requested_at": draw.moment(5),
            "region": draw.choice(REGIONS),
            "power_action": draw.choice(
                ["stop", "start"] * 5 + ["STOP", "pause", None]
            ),
            "instance_group": draw.choice(GROUPS),
            "instance_list": draw.maybe(make_instance_list(), 0.95),
        }
        for request_id in range(300)
    ]
    return draw.with_repeats(records)


def _servers(draw):
    def make_identity_doc():
        account = draw.choice([*ACCOUNTS * 4, "0000-0000-0001", "none", None])
        region = draw.choice([*REGIONS, " us-east-1\n", "US-EAST-1", "?", None])
        doc = json.dumps(
            {"region": region, "extra": [{"region": "x"}], "accountId": account}
        )
        invalid_docs = [
            None,
            "",
            "{}",
            "null",
            "<html>",
            doc[:-1],
            doc + "]",
            doc * 2,
            f"[{doc}]",
        ]
        return draw.choice([doc] * 40 + invalid_docs + [doc.replace('"', "'")])

    tag_keys = ["aws:autoscaling:groupName"] * 3 + ["Name"]
    records = [
        {
            "instance_id": f"i-{i}",
            "server_name": draw.maybe(draw.choice(STACKS[:2] * 8 + STACKS)),
            "image_id": draw.choice(IMAGES[:4] * 8 + IMAGES + ["ami-gone"]),
            "launched_at": draw.moment(2),
            "identity_doc": make_identity_doc(),
            "tags": draw.tags(
                tag_keys, lambda: f"asg-{draw.choice([1, 1, draw.randrange(14)])}"
            ),
        }
        for i in range(400)
    ]
    return draw.with_repeats(records)


def _machine_images(draw):
    cycles = {
        "ami-20": "ami-21",
        "ami-21": "ami-22",
        "ami-22": "ami-20",
        "ami-23": "ami-23",
    }
    return [
        {
            "image_id": image,
            "image_name": draw.maybe("base"),
            "owner_account": draw.choice(ACCOUNTS),
            "region": draw.choice(REGIONS),
            "created_at": datetime(2024, 1, draw.randint(1, 2)),
            "parent_image_id": cycles.get(
                image, draw.maybe(draw.choice([*IMAGES, "ami-gone"]))
            ),
        }
        for image in IMAGES
    ]


def _image_manifests(draw):
    def sparsify(fields):
        return {
            key: draw.maybe(val, 0.95)
            for key, val in fields.items()
            if draw.random() < 0.95
        }

    def make_region_entry():
        image = draw.choice(IMAGES[:4] * 2 + ["", "ami-gone"])
        return sparsify({"RegionName": draw.choice(REGIONS), "LatestAmiId": image})

    def make_account_entry(account_id):
        regions = [make_region_entry() for _ in range(draw.randrange(5))]
        name = draw.choice(["one", "two", ""])
        return sparsify(
            {"AccountNumber": account_id, "AccountName": name, "Regions": regions}
        )

    def make_body():
        accounts = [
            make_account_entry(account_id) for account_id in draw.choices(ACCOUNTS, k=7)
        ]
        return json.dumps(
            {"Accounts": accounts, "Release": "1"}, indent=draw.choice([None, 2])
        )

    bodies = [
        None,
        make_body(),
        "<html>",
        make_body(),
        '{"Accounts": []}',
        make_body(),
        '{"Accounts": {}}',
    ]
    bodies += [
        make_body(),
        "{}",
        "",
        make_body()[:-3],
        make_body() + "x",
        f"[{make_body()}]",
    ]
    return [
        {"manifest_id": 3 * i, "published_at": draw.moment(), "body": body}
        for i, body in enumerate(bodies)
    ]


def _word_lists(draw):
    words = [*WORDS[:5], "", None]

    def make_pair():
        return {
            "first_word": draw.choice(words),
            "second_word": draw.choice([*words, "absent"]),
        }

    return [
        {
            "list_id": list_id,
            "words": draw.maybe(
                draw.choices(words, k=draw.choice([0, 1, 2, 6, 40])), 0.9
            ),
            "pairs": draw.maybe(
                [draw.maybe(make_pair(), 0.95) for _ in range(draw.randrange(9))], 0.9
            ),
        }
        for list_id in range(120)
    ]


def _catalog_entries(draw):
    tablespaces = ["MAIN"] * 8 + [
        "main",
        "MAIN ",
        "O'HARA",
        "é",
        "e\u0301",
        "",
        None,
        None,
    ]
    return [
        {
            "entry_id": i - 20 + (i // 90) * 2**60,
            "object_id": draw.randrange(50),
            "owner_name": draw.choice(["DW", "DW", "dw", "null"]),
            "table_name": draw.choice(["T"] * 30 + TEXTS[1:-1]),
            "tablespace_name": draw.choice(tablespaces),
            "status": draw.choice(
                ["VALID"] * 4 + ["VALID ", "valid", "DROPPED", "DROPPED ", None]
            ),
            "num_rows": draw.maybe(draw.choice([0, 2**62])),
            "size_mb": draw.maybe(
                Decimal(draw.choice(["0.00", "0.50", "-999999999999.99"]))
            ),
            "last_analyzed": draw.maybe(draw.moment(80)),
            "changed_at": draw.moment(1)
            - timedelta(draw.choice([0, 38, 39, 161, 162])),
            "remarks": draw.choice(TEXTS),
        }
        for i in draw.sample(range(200), 200)
    ]


def _documents(draw):
    def make_text():
        vocab = draw.choice(
            [WORDS, ["the", "x"], ["x"], [*WORDS, *STACKS, "a\vb", "a\u00a0b"]]
        )
        words = draw.choices(vocab, k=draw.choice([0, 1, 3, 12, 60]))
        return "".join(
            word + draw.choice([" ", " ", "  ", "\t", "\r\n"]) for word in words
        )

    return [
        {
            "doc_id": 7 * i - 100,
            "text": draw.maybe(make_text(), 0.95),
            "lang": draw.choice(["en", "en", "EN", None]),
            "source": "test",
            "n_chars": 0,
        }
        for i in draw.sample(range(900), 900)
    ]


_TABLE_GENERATORS = [
    *(_stacks, _snapshots, _disk_volumes, _run_log, _scaling_groups, _db_instances),
    *(_power_requests, _servers, _machine_images, _image_manifests, _word_lists),
    *(_catalog_entries, _documents),
]
_COLUMN_TYPES = {
    "size_gib": pa.int32(),
    "desired_capacity": pa.int32(),
    "size_mb": pa.decimal128(14, 2),
}


def write_tables(output_dir, seed, empty=False):
    """Write each input table as a Parquet file named after its generator; return the directory."""
    for generator in _TABLE_GENERATORS:
        name = generator.__name__.lstrip("_")
        table = pa.Table.from_pylist(generator(_RandomDataGenerator(f"{name}-{seed}")))
        schema = pa.schema(
            (field.name, _COLUMN_TYPES.get(field.name, field.type))
            for field in table.schema
        )
        table = schema.empty_table() if empty else table.cast(schema)
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)
