"""DataFrame operators that keep work balanced under data skew."""
