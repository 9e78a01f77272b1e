"""Test that entity definitions are validated on construction."""

from dataclasses import replace

import pytest

from tiffin.model.entities import ADDRESS, MENU
from tiffin.model.spec import Field


def test_unknown_tag_is_rejected():
    with pytest.raises(ValueError, match="tag"):
        Field("phone", "phone", tag="pii")


def test_unknown_column_is_rejected():
    with pytest.raises(ValueError, match="unknown columns"):
        replace(MENU, upsert=replace(MENU.upsert, guard=("cost",)))


def test_file_order_must_include_every_field():
    with pytest.raises(ValueError, match="file_order"):
        replace(ADDRESS, file_order=ADDRESS.file_order[1:])


def test_upsert_key_must_be_a_required_field():
    with pytest.raises(ValueError, match="required"):
        replace(MENU, upsert=replace(MENU.upsert, key=("category",)))
