"""Inputs and outputs: user sources, table readers, JSON Lines export."""
