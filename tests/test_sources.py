"""Readers for staged sheets and user lists; the file contents are made up for the tests."""

import os
import tempfile
from payline.sources.tables import read_user_list


def test_user_list_is_tab_separated_without_header(spark):
    folder = tempfile.mkdtemp(prefix="user-list-")
    path = os.path.join(folder, "users.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("1\tZoë\tvan der Berg\n2\tJosé Maria\tÅström\n")
    rows = read_user_list(spark, path).orderBy("id").collect()
    assert [(r.id, r.first_name, r.last_name) for r in rows] == [(1, "Zoë", "van der Berg"), (2, "José Maria", "Åström")]
