"""Wording of common licenses, with the parts that may be missing or replaced marked.

The markup is that of ``license_templates``. Copyright lines, which stand before the wording,
are left out.
"""

#: Conditions shared by the BSD licenses, up to the last one.
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<optional>>1.<<end>> Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. <<optional>>2.<<end>> Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""
_BSD_ENDORSEMENT = """
<<optional>>3.<<end>> Neither the name of <<any:12>> nor the names of <<any:6>> contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by <<any:12>> "as is" and any express or implied warranties, including, but not limited to, the
implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall <<any:12>> be
liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to,
procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on
any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way
out of the use of this software, even if advised of the possibility of such damage.
"""
#: Disclaimer shared by the MIT license and the Unlicense.
_AS_IS = """
The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and <<optional>>noninfringement<<end>>
<<optional>>non-infringement<<end>>. In no event shall <<any:12>> be liable for any claim, damages or other liability, whether in
an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings
in the software.
"""


def _gnu_notice(name: str) -> str:
    return f"""
free software<<optional>>;<<end>> you can redistribute it and/or modify it under the terms of the {name} as published by the
Free Software Foundation<<optional>>, either<<end>> version <<any:2>> of the License<<optional>>, or (at your option) any later
version<<end>>. <<any:8>> is distributed in the hope that it will be useful, but without any warranty; without even the implied
warranty of merchantability or fitness for a particular purpose. See the {name} for more details.
"""


#: Label and complete mandatory wording: of the license, or of the notice it tells authors to use.
LICENSE_TEXTS = (
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
<<optional>>(including the next paragraph)<<end>> shall be included in all copies or substantial portions of the Software.
""" + _AS_IS),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("isc", """
Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is provided
"as is" and <<any:12>> disclaims all warranties with regard to this software including all implied warranties of
merchantability and fitness. In no event shall <<any:12>> be liable for any special, direct, indirect, or consequential damages
or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other
tortious action, arising out of or in connection with the use or performance of this software.
"""),
    ("zlib", """
This software is provided 'as-is', without any express or implied warranty. In no event will <<any:12>> be held liable for any
damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
<<optional>>1.<<end>> The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an <<any:1>> in the product documentation would be appreciated but is not
required. <<optional>>2.<<end>> Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. <<optional>>3.<<end>> This notice may not be removed or altered from any source distribution.
"""),
    ("unlicense", """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile,
sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.
""" + _AS_IS),
    ("apache-2.0", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at <<any:2>> apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "as is" basis, without warranties or
conditions of any kind, either express or implied. See the License for the specific language governing permissions and
limitations under the License.
"""),
    ("gpl", _gnu_notice("GNU General Public License")),
    ("lgpl", _gnu_notice("GNU Lesser General Public License")),
    ("agpl", _gnu_notice("GNU Affero General Public License")),
    ("mpl-2.0", """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at <<any:2>> mozilla.org/MPL/2.0/.
"""),
)
