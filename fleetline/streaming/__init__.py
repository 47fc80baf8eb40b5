"""Structured Streaming jobs that keep the fleet tables live as pings land."""

from fleetline.streaming.jobs import FleetStream, start_fleet_stream

__all__ = ["FleetStream", "start_fleet_stream"]
