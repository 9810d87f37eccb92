"""Capacity planning and finance reports on raw billing rows. Amounts are summed per currency."""
