"""Distributed execution patterns shared by operators, designed to tolerate key skew and executor loss."""
