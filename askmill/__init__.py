"""Analytics and bulk writes on Spark for a question-and-answer forum and a school directory."""

from askmill.forum import Forum
from askmill.school import School
from askmill.session import build_session
from askmill.sources.dataset import Dataset
from askmill.sources.warehouse import Warehouse

__all__ = ["Dataset", "Forum", "School", "Warehouse", "build_session"]
