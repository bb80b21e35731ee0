"""Plain-Python restatements of name resolution, used as test oracles."""

import os
import re

import pandas as pd

NAME_SOURCES = (
    ("disaster_records", "country"),
    ("mineral_production", "country"),
    ("debt_grid", "c0"),
    ("income_classes", "economy"),
)


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def resolver(countries):
    pats = [(r.iso3, r.name_short, re.compile(r.name_regex, re.IGNORECASE)) for r in countries.itertuples()]

    def resolve(name):
        hits = [(iso, short) for iso, short, rx in pats if rx.search(name)]
        if not hits:
            return "not found", None
        exact = [h for h in hits if h[1].upper() == name.strip().upper()]
        return min(exact or hits)

    return resolve
