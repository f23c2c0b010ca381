"""Tables updated incrementally as purchases and predictions arrive."""
