"""Purchasing: supplier delivery performance, spend and open orders."""
