"""Reusable table operators: joins with checked broadcasts, row expansion, ordinals, quality checks, graphs."""
