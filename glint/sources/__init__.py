"""Inputs and outputs: table and raw-file readers, the history log and the experiment run log."""
