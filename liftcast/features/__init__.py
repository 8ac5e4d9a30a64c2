"""Muscle group classification and point-in-time features for completed sessions."""
