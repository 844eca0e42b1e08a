"""Reward recommendations based on user preferences learned from vouchers, ratings and visits."""
