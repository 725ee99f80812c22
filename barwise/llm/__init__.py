"""Preparation of training text: cleaning, duplicates, tokens and shards."""

import sys

from barwise.functions.shipping import ship_by_value

# Tasks carry the code of this package with them; executors need not have it installed.
ship_by_value(sys.modules[__name__])
