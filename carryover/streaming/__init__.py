"""Streaming loads: order lines, quarantine, orders and daily sales as rows arrive."""
