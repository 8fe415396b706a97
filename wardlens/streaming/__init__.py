"""Restartable streams that keep tables up to date as pages and raw rows arrive."""
