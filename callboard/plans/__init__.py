"""The board's business rules, implemented as DataFrame transformations.

Inputs are raw tables as stored. Each plan applies its filters and then converts empty strings to null.
"""
