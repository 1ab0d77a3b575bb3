"""Ratings analytics and movie recommendations: batch jobs, streams and reports."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from reelrank.session import build_session
