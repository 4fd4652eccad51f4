"""Readers for landed tables, zips, folder trees and the JSON documents inside them."""
