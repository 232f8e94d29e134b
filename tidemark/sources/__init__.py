"""Readers for files, topics (as message tables or Kafka), index exports, log trees and growing files."""
