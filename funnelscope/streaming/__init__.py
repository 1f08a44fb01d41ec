"""Incremental refresh of the merchant table from an event stream."""

from funnelscope.streaming.refresh import MerchantRefresh

__all__ = ["MerchantRefresh"]
